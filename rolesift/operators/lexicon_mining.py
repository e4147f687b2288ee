"""Mine a corpus for out-of-vocabulary words, new words and compounds, and re-estimate lexicon frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    arrays_zip,
    broadcast,
    ceil,
    col,
    concat,
    count,
    every,
    explode,
    expr,
    inline,
    least,
    left,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    right,
    row_number,
    size,
    transform,
    when,
)

from rolesift.functions.text import is_word, char_ngrams
from rolesift.operators.lexicon import clean_lexicon
from rolesift.operators.segmentation import Segmenter
from rolesift.operators.skew import lookup
from rolesift.operators.tally import count_terms_with_doc_freq, drop_row_markers
from rolesift.runtime import broadcast_if_small, checkpoint

# A collocation must account for at least this fraction of its rarer character's occurrences as a standalone token.
MIN_AFFINITY_RATIO = 0.05
IDEOGRAPH_RUN_PATTERN = r"\p{Lo}+"


def find_oov_words(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Find out-of-vocabulary words in postings, with their ``total_count``, ``n_postings`` and ``n_titles``."""
    per_title = drop_row_markers(count_terms_with_doc_freq(words, ["title"]))
    totals = (
        F.sum("tf").alias("total_count"),
        F.sum("n_holders").alias("n_postings"),
        count("*").alias("n_titles"),
    )
    # If the lexicon is broadcast, Spark pushes the anti join below both aggregations, so known words are never shuffled.
    known_words = broadcast_if_small(
        lexicon.filter(col("freq") > 0).select(col("word").alias("term"))
    )
    return per_title.groupBy("term").agg(*totals).join(known_words, "term", "left_anti")


def find_compound_candidates(
    tokens: DataFrame, lexicon: DataFrame, min_pairs: int = 10, min_lift: float = 20
) -> DataFrame:
    """Find word bigrams that occur far more often than chance and whose concatenation is not in the lexicon.

    ``lift`` is the ratio of a bigram's observed count to its expected count if the words were independent.
    Bigrams never span a non-word token.
    """
    # The last token of each text is paired with null. Every token is then the left side of exactly one bigram, so
    # unigram counts can be derived from the bigram counts.
    next_tokens = F.slice("tokens", 2, size("tokens")).alias("right_word")
    bigrams = tokens.select(
        inline(arrays_zip(col("tokens").alias("left_word"), next_tokens))
    )
    bigram_counts = checkpoint(
        bigrams.groupBy("left_word", "right_word").agg(count("*").alias("n_pair"))
    )
    unigram_counts = bigram_counts.groupBy(col("left_word").alias("word")).agg(
        F.sum("n_pair").cast("double").alias("n")
    )
    word_counts = checkpoint(unigram_counts.filter(is_word(col("word"))))

    frequent_words = word_counts.filter(col("n") >= min_pairs)
    frequent_bigrams = bigram_counts.filter(col("n_pair") >= min_pairs)
    with_left = lookup(
        frequent_bigrams,
        frequent_words.toDF("left_word", "n_left"),
        "left_word",
        "right_word",
    )
    with_both = lookup(
        with_left,
        frequent_words.toDF("right_word", "n_right"),
        "right_word",
        "left_word",
    )
    lift = (
        col("n_pair")
        * word_counts.agg(F.sum("n")).scalar()
        / (col("n_left") * col("n_right"))
    )
    return (
        with_both.withColumns({"lift": lift, "word": concat("left_word", "right_word")})
        .filter(col("lift") >= min_lift)
        .join(clean_lexicon(lexicon), "word", "left_anti")
        .select("left_word", "right_word", "n_pair", "lift")
    )


def refit_counts(
    texts: DataFrame, text_col: str, lexicon: DataFrame, num_iterations: int = 3
) -> DataFrame:
    """Re-estimate lexicon frequencies by repeatedly segmenting the corpus and counting words with add-one smoothing.

    Returns a lexicon with the same words, keeping the original frequency as ``old_freq``.
    """
    current = clean_lexicon(lexicon).withColumn("old_freq", col("freq"))
    for _ in range(num_iterations):
        tokens = (
            Segmenter(current)
            .tokens(texts, text_col)
            .select(explode("tokens").alias("word"))
        )
        with_counts = current.join(tokens.groupBy("word").count(), "word", "left")
        current = checkpoint(
            with_counts.selectExpr("word", "1 + coalesce(count, 0) AS freq", "old_freq")
        )
    return current


def discover_words(
    texts: DataFrame,
    text_col: str,
    lexicon: DataFrame,
    min_count: int = 3,
    min_lift: float = 50,
) -> DataFrame:
    """Discover words missing from the lexicon and return them as new lexicon entries.

    An unknown word is segmented into a run of single-character tokens. Two adjacent characters in such runs form a
    collocation if they co-occur more than once, and ``min_lift`` times more often than chance. Runs are split at
    every other pair, giving candidates of any length, and the corpus is segmented again with these candidates.
    A candidate is accepted if it occurs at least ``min_count`` times, or twice if one of its characters is not a
    word on its own. Counts are scaled to the lexicon's total so that new and existing frequencies are comparable.
    """
    known_words = checkpoint(clean_lexicon(lexicon))
    runs, token_count = _count_single_char_runs(
        Segmenter(known_words).tokens(texts, text_col)
    )
    total_freq = known_words.agg(F.sum(col("freq").cast("double"))).first()[0] or 0
    scaled_freq = ceil(col("n") * max(total_freq / max(token_count, 1), 1)).alias(
        "freq"
    )

    new_words = _count_candidate_words(runs, min_lift / max(token_count, 1)).join(
        known_words, "word", "left_anti"
    )
    candidate_chars = new_words.withColumn(
        "letter", explode(array_distinct(char_ngrams("word", lit(1))))
    )
    known_chars = known_words.filter(F.length("word") == 1).toDF("letter", "freq")
    candidates = checkpoint(
        candidate_chars.join(
            broadcast(known_chars), "letter", "left"
        )  # At most one row per Unicode code point.
        .groupBy("word", "n")
        .agg(
            when(every(col("freq").isNotNull()), min_count)
            .otherwise(min(min_count, 2))
            .alias("needed")
        )
        .filter("n >= needed")
    )
    tokens = Segmenter(
        known_words.union(candidates.select("word", scaled_freq))
    ).tokens(texts, text_col)
    word_counts = (
        tokens.select(explode("tokens").alias("word"))
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return (
        candidates.drop("n")
        .join(word_counts, "word")
        .filter("n >= needed")
        .select("word", scaled_freq)
    )


def with_discovered_words(
    texts: DataFrame, text_col: str, lexicon: DataFrame
) -> DataFrame:
    """Extend the lexicon with ``discover_words``, so the new words are no longer split into single characters."""
    return clean_lexicon(lexicon).unionByName(
        checkpoint(discover_words(texts, text_col, lexicon))
    )


def _count_single_char_runs(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the count ``n`` of each ``run`` of single-character tokens, and the total token count."""
    single_chars = transform("tokens", lambda token: when(F.length(token) == 1, token))
    runs = regexp_extract_all(
        array_join(single_chars, "", null_replacement=" "),
        lit(IDEOGRAPH_RUN_PATTERN),
        0,
    )
    # Append a null sentinel to each row to count the tokens in the same pass.
    exploded = df.withColumn("size", size("tokens")).withColumn(
        "run", explode(array_append(runs, None))
    )
    run_counts = exploded.groupBy("run").agg(expr("sum(if(run IS NULL, size, 1)) AS n"))
    run_counts = checkpoint(
        run_counts.withColumn("run_id", monotonically_increasing_id())
    )
    return run_counts.filter("run IS NOT NULL"), sum(
        row.n for row in run_counts.filter("run IS NULL").collect()
    )


def _count_candidate_words(runs: DataFrame, min_affinity: float) -> DataFrame:
    """Split runs between weakly associated characters and count each multi-character ``word`` seen at least twice."""

    def count_ngrams(length: int) -> DataFrame:
        ngrams = runs.select(
            explode(char_ngrams("run", lit(length))).alias("stretch"), "n"
        )
        return ngrams.groupBy("stretch").agg(F.sum("n").cast("double").alias("n"))

    char_counts = checkpoint(count_ngrams(1))
    bigram_counts = count_ngrams(2).toDF("pair", "n_pair").filter("n_pair > 1")
    for side, extract_char in {"head": left, "tail": right}.items():
        side_counts = broadcast(
            char_counts.toDF(side, f"n_{side}")
        )  # At most one row per Unicode code point.
        bigram_counts = bigram_counts.join(
            side_counts, extract_char("pair", lit(1)) == col(side)
        )
    meets_min_affinity = col("n_pair") >= min_affinity * col("n_head") * col("n_tail")
    meets_min_ratio = col("n_pair") >= MIN_AFFINITY_RATIO * least("n_head", "n_tail")
    collocations = checkpoint(
        bigram_counts.filter(meets_min_affinity & meets_min_ratio).select("pair")
    )

    bigrams = runs.select(
        "run_id", posexplode(char_ngrams("run", lit(2))).alias("place", "pair")
    )
    matched_bigrams = lookup(bigrams, collocations, "pair", "run_id", "left_semi")
    # Gaps and islands: consecutive collocations form one word and share the same position minus row number.
    island_id = col("place") - row_number().over(
        Window.partitionBy("run_id").orderBy("place")
    )
    islands = matched_bigrams.withColumn("piece", island_id).groupBy("run_id", "piece")
    word_expr = "left(min_by(pair, place), 1) || listagg(right(pair, 1)) WITHIN GROUP (ORDER BY place) AS word"
    candidates = islands.agg(expr(word_expr)).join(runs.select("run_id", "n"), "run_id")
    return candidates.groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1")
