"""Input tables for tests. All postings, resumes, files and models are synthetic; many are deliberately malformed."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rolesift.sources.data_folder import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}
START_TIME = datetime(2025, 1, 1, tzinfo=UTC)
CSV_HEADER = ",岗位名,经验与学历,工作描述"
TSV_HEADER = CSV_HEADER.replace(",", "\t")

CJK_CHARS = [chr(0x4E00 + offset) for offset in range(70)]
WORDS = list(
    dict.fromkeys(
        "".join(random.Random(n).choices(CJK_CHARS, k=2 + n % 2)) for n in range(110)
    )
)
WORDS_BY_DOMAIN = {
    "backend": WORDS[:24],
    "frontend": WORDS[18:42],
    "testing": WORDS[50:74],
    "product": WORDS[74:98],
}
COMMON_WORDS = WORDS[98:]
NOISE_TOKENS = [
    "，",
    "。",
    " ",
    "\t",
    "\n",
    "\r\n",
    "\r",
    "'",
    '"',
    "\\xa0",
    "\xa0",
    "？",
    "🚀",
    "𠯄",
    "Ｘ",
    "e\u0301",
]
NOISE_TOKENS += ["=", "~", "SQL", "sql", "C++", "3D", "\\", "\u2028", "\ufeff"]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each input table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    folder.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column.split()[0], ARROW_TYPES[column.split()[1]])
            for column in ddl.split(", ")
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    postings = _make_postings(rng)
    return {
        "postings": postings,
        "posting_recrawls": _make_recrawls(rng, postings),
        "posting_files": _make_posting_files(),
        "resumes": _make_resumes(rng),
        "role_samples": _make_role_samples(rng),
        "feature_vectors": _make_vectors(),
        "base_lexicon": _lexicon(rng),
        "domain_dict_lines": _make_dictionary_lines(),
        "role_models": role_models(),
        "documents": _make_documents(rng),
    }


def make_insufficient_data_tables() -> dict[str, list[tuple]]:
    """Return tables that have rows, but too few titles to build a vocabulary, no valid lexicon entry and no model."""
    tables = make_edge_case_tables()
    postings = [
        posting for posting in tables["postings"] if posting[1] in ("后端", "dba")
    ]
    return tables | {
        "postings": postings,
        "base_lexicon": [("", 5), ("x", 0)],
        "role_models": [],
    }


def _make_tokens(rng: random.Random, domain: str, count: int) -> list[str]:
    token_pools = rng.choices(
        [WORDS_BY_DOMAIN[domain], COMMON_WORDS, WORDS, NOISE_TOKENS],
        [6, 2, 1, 3],
        k=count,
    )
    return [rng.choice(pool) for pool in token_pools]


def _make_text(rng: random.Random, domain: str, num_tokens: int) -> str:
    return "".join(_make_tokens(rng, domain, num_tokens))


def _make_postings(rng: random.Random) -> list[tuple]:
    title_counts = {
        "后端": 420,
        "前端": 130,
        "测试": 101,
        "产品": 100,
        " 后端": 104,
        "Ｘ": 9,
        "𠯄": 9,
        "dba": 8,
    }
    title_counts |= {' a, "b"\r\n\\ ': 7, "DBA": 6, " ": 3} | {
        f"rare {i}": 1 + i % 3 for i in range(60)
    }
    domains = list(WORDS_BY_DOMAIN)
    postings = [
        (title, "3y", "[" + _make_text(rng, domains[i % 4], rng.randint(1, 40)), "city")
        for i, (title, count) in enumerate(title_counts.items())
        for _ in range(count)
    ]
    postings += [postings[0]] * 30
    postings += [
        (' a, "b"\r\n\\ ', ' "1y", \\', "['", "city"),
        ("后端", " ", "[]", "city"),
        ("后端", "3y", "🚀" + _make_text(rng, "backend", 6000), "city"),
        ("wordless", "3y", "[2024 007]", "city"),
        ("off vocabulary", "3y", "[Zzyzx", "city"),
        *[
            (*postings[1][:i], missing_value, *postings[1][i + 1 :])
            for i in range(4)
            for missing_value in (None, "")
        ],
    ]
    rng.shuffle(postings)
    ids = [
        -(2**63),
        2**63 - 2,
        2**63 - 1,
        *rng.sample(range(10_000), len(postings) - 3),
    ]
    # About half of the timestamps fall within a few hours of the half-year boundary (July 1).
    hours = [
        rng.choice([rng.randrange(365 * 24), 181 * 24 + rng.randint(-9, 9)])
        for _ in postings
    ]
    return [
        (key, *posting, START_TIME + timedelta(hours=hour))
        for key, posting, hour in zip(ids, postings, hours)
    ]


def _make_recrawls(rng: random.Random, postings: list[tuple]) -> list[tuple]:
    crawl_targets = [(posting[0], posting[-1]) for posting in postings[:40]] + [
        (20_000 + i, START_TIME) for i in range(15)
    ]
    rows = []
    for recrawl_id in range(150):
        posting_id, stored_at = rng.choice(crawl_targets)
        withdrawn = rng.random() < 0.25
        fields = (
            rng.choice(["前端", "new title", None]),
            "2y",
            "[" + _make_text(rng, "product", 12),
            "city",
        )
        crawled_at = stored_at + timedelta(days=rng.choice([-1, 0, 0, 1]))
        rows.append(
            (
                recrawl_id,
                posting_id,
                *([None] * 4 if withdrawn else fields),
                crawled_at,
                withdrawn,
            )
        )
    rare_posting = next(posting for posting in postings if posting[1] == "rare 0")
    rows += [
        (-1, rare_posting[0], None, None, None, None, rare_posting[-1], True),
        *rows[:10],
    ]
    return rng.sample(rows, len(rows))


def _make_posting_files() -> list[tuple]:
    contents = {
        "plain.csv": f'{CSV_HEADER}\n1,a,b,"[\'c\', ""d""]"\n2, , ,[\n\n3,a,,c\n4,a,b\n5,a,b,c,d\n#6,a,b,"x\r\ny\nz"',
        "windows.csv": f'\ufeff{CSV_HEADER}\r\n1,a,b,"x\r\ny"\r\n\r\n,a,b,c\r\nx,a,"",c\r\n2,a\\,b,\\N\r\n',
        "mixed.csv": f'\n{CSV_HEADER}\n1,a,b,c\r\n\r\n2,a,b,\r\n3,a,b,"d"\r\n4,a,b,"e,\r"\n \n',
        "empty.csv": "",
        "header.csv": CSV_HEADER,
        "plain.tsv": f'\ufeff{TSV_HEADER}\r\n1\t"a\tb"\t\\c,\r2\t \tb\tc\n\n3\ta\t\tc\n4\ta\n#5\ta\tb\t""',
        "empty.tsv": "",
        "notes.txt": f"{CSV_HEADER}\n1,a,b,c\n",
    }
    files = [*contents.items(), ("plain.csv", contents["plain.csv"])]
    return [(file_id, name, text) for file_id, (name, text) in enumerate(files, -1)]


def _make_resumes(rng: random.Random) -> list[tuple]:
    texts = [
        _make_text(rng, rng.choice(list(WORDS_BY_DOMAIN)), rng.randint(1, 25))
        for _ in range(150)
    ]
    texts += [
        None,
        "",
        " \n",
        texts[0],
        WORDS[0] + WORDS[1] + "，" + WORDS[2],
        _make_text(rng, "testing", 5000),
    ]
    rows = [
        (
            request_id,
            rng.choice([None, 1, rng.randrange(200)]),
            START_TIME + timedelta(hours=4 * rng.randrange(20)),
            text,
        )
        for request_id, text in enumerate(texts)
    ]
    rows += [rows[3]] * 60 + rows[:5]
    return rng.sample(rows, len(rows))


def _make_role_samples(rng: random.Random) -> list[tuple]:
    domains = rng.choices(list(WORDS_BY_DOMAIN), k=900)
    rows = [
        (domain if rng.random() < 0.97 else "selling", _make_tokens(rng, domain, 20))
        for domain in domains
    ]
    rows += [(None, WORDS[:5]), ("backend", None), ("backend", [])]
    rows += [("testing", [None, "", WORDS[50]]), ("lonely", [""])]
    return [(sample_id, *row) for sample_id, row in enumerate(rows, -20)]


def _make_vectors() -> list[tuple]:
    first_values = [
        0.0,
        1.0,
        3.0,
        -1.0,
        1e300,
        -1e300,
        None,
        math.nan,
        math.inf,
        -math.inf,
    ]
    vectors = [None, [], [1.0] * 3, [1.0] * 5, [1e308, -1e308, -1e308, 5.0]]
    return list(enumerate(vectors + [[value, 1.0, 1.0, 0.0] for value in first_values]))


def _lexicon(rng: random.Random) -> list[tuple]:
    rows = [
        (word, rng.choice([10, 20, 40, 400]))
        for word in [*WORDS, *CJK_CHARS[:40], "C++", "SQL"]
    ]
    rows += [
        ("".join(rng.choices(CJK_CHARS, k=2)), rng.choice([10, 20, 40]))
        for _ in range(500)
    ]
    return rows + [
        (WORDS[3], 1),
        ("", 50),
        ("🚀", 0),
        ("𠯄Ｘ", 30),
        ("？", -4),
        (" \t", 20),
        rows[0],
    ]


def _make_dictionary_lines() -> list[tuple]:
    lines = [
        f"{WORDS[0]}{WORDS[1]} \t 900\r",
        f"{WORDS[2]} 1",
        "3D\t7",
        "3d\r008",
        "3D\n9",
        "\ufeff词 5",
        "",
        " \r",
    ]
    lines += [
        "词",
        "词 0",
        "词 -3",
        "词 1.5",
        "词 5 n",
        "词 1234567890123",
        "词 ５",
        "词\u30005",
    ]
    rows = [
        (name, line_no, line)
        for name in ("a.dict", "_b.dict")
        for line_no, line in enumerate(lines, 1)
    ]
    return rows + [
        ("c.dict", 1, "\ufeff首 4"),
        ("", 1, "无名 1"),
        ("../词/" * 80, 1, "长名 2"),
    ]


def role_models() -> list[tuple]:
    def join_quoted(words: list[str]) -> str:
        return ", ".join(f"'{word}'" for word in words)

    return [
        (
            "frontend",
            "bank",
            0,
            join_quoted(WORDS_BY_DOMAIN["frontend"][:12] + ["C++", "3D"]),
            [0.75] * 12 + [-0.25, 1.0],
            -1.5,
        ),
        (
            "testing",
            "bank",
            1,
            join_quoted(
                WORDS_BY_DOMAIN["testing"][:8] + WORDS_BY_DOMAIN["testing"][:1]
            ),
            [0.5, None] + [1.0] * 10,
            -1.0,
        ),
        (
            "backend",
            "bank",
            1,
            join_quoted(WORDS_BY_DOMAIN["backend"][:10]),
            [1.0] * 9,
            -2.0,
        ),
        ("lonely", "bank", 2, "", [], 0.0),
        (
            "product",
            "screen",
            0,
            f" '{WORDS[74]}' ,,'{WORDS[75]}'",
            [1.0, 0.5, 0.5, None],
            -1.0,
        ),
        ("anyone", "screen", 1, "'SQL'", [-1.0, 0.0, 0.0], 0.5),
    ]


def _make_documents(rng: random.Random) -> list[tuple]:
    words = ["the", "The", "l'été", "x2", "2x", "ab3cd", "²", "straße", "a-b", "𠯄"]
    words += [f"w{chr(97 + n % 26) * (1 + n // 26)}" for n in range(50)]
    rows = [
        (" ".join(rng.choices(words, k=12)), rng.choice("ab"), rng.choice("pqrstuvw"))
        for _ in range(120)
    ]
    rows += [(None, "a", "p"), ("the", "", "p"), ("x 42", "c", "p")]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]
