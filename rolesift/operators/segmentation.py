"""Lexicon-based word segmentation for text without spaces."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
)

from rolesift.functions.text import NON_WORD_PATTERN, char_ngrams
from rolesift.functions.values import array_literal
from rolesift.kernels.word_lattice import TokenPredicate, segment_strings, build_trie
from rolesift.operators.lexicon import clean_lexicon
from rolesift.operators.postings import clean_text_rows
from rolesift.operators.skew import lookup
from rolesift.runtime import checkpoint, collect_if_small

LEXICON_ROW_BYTES = 32


class Segmenter:
    """Tokenises text in any number of DataFrames using one lexicon of ``word`` and ``freq``.

    A lexicon within the broadcast limit is indexed once and broadcast to the executors, so segmentation
    needs no shuffle. A larger lexicon stays distributed and is joined to each text on the words that
    the text contains. Both strategies produce the same tokens.
    """

    def __init__(self, lexicon: DataFrame):
        words = clean_lexicon(lexicon)
        collected = collect_if_small(words, LEXICON_ROW_BYTES)
        self._lexicon = (
            _JoinedLexicon(words)
            if collected is None
            else _BroadcastLexicon(words.sparkSession, collected)
        )

    def tokens(
        self, df: DataFrame, text_col: str, among: Sequence[str] | None = None
    ) -> DataFrame:
        """Add ``tokens``, which concatenate to the original text. Null text yields an empty array.

        If ``among`` is given, only tokens in that list are returned, which avoids transferring the rest.
        """
        if among is None:
            return self._segment(df, text_col, "tokens", None)
        allowed_tokens = pa.array(among, pa.string())
        return self._segment(
            df, text_col, "tokens", lambda tokens: pc.is_in(tokens, allowed_tokens)
        )

    def words(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``words``: the tokens that pass ``functions.text.is_word``."""

        def is_word(tokens: pa.StringArray) -> pa.BooleanArray:
            return pc.invert(pc.match_substring_regex(tokens, NON_WORD_PATTERN))

        return self._segment(df, text_col, "words", is_word)

    def _segment(
        self,
        df: DataFrame,
        text_col: str,
        output_col: str,
        predicate: TokenPredicate | None,
    ) -> DataFrame:
        valid_text = coalesce(make_valid_utf8(text_col), lit(""))
        return self._lexicon.cut(
            df.withColumn(output_col, valid_text), output_col, predicate
        )


class _BroadcastLexicon:
    """A lexicon broadcast to every executor as a trie."""

    def __init__(self, spark: SparkSession, words: pa.Table):
        freqs = words["freq"].to_numpy()
        trie = build_trie(
            words["word"].combine_chunks(), freqs, total=freqs.sum(dtype=float)
        )
        self._trie = spark.sparkContext.broadcast(trie)

    def cut(
        self, df: DataFrame, column: str, predicate: TokenPredicate | None
    ) -> DataFrame:
        """Replace the text in ``column`` with its tokens."""
        trie = self._trie

        @arrow_udf("array<string>")
        def segment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield segment_strings(texts, trie.value, predicate)

        # The UDF is deterministic. Marking it otherwise stops the optimiser from re-evaluating it in a later filter.
        return df.withColumn(column, segment.asNondeterministic()(column))


class _JoinedLexicon:
    """A lexicon that is too large to broadcast and is joined to the text instead."""

    def __init__(self, words: DataFrame):
        self._words = checkpoint(words)
        summary = self._words.agg(
            F.sum(col("freq").cast("double")), collect_set(length("word"))
        )
        self._total, self._word_lengths = summary.first()

    def cut(
        self, df: DataFrame, column: str, predicate: TokenPredicate | None
    ) -> DataFrame:
        """Replace the text in ``column`` with its tokens."""
        total = self._total

        @arrow_udf("array<string>")
        def segment(texts: pa.Array, entries: pa.Array) -> pa.Array:
            words = (
                pa.Table.from_struct_array(entries.flatten())
                .group_by(["word", "freq"])
                .aggregate([])
            )
            return segment_strings(
                texts,
                build_trie(
                    words["word"].combine_chunks(), words["freq"].to_numpy(), total
                ),
                predicate,
            )

        keyed = checkpoint(df.withColumn("_row", monotonically_increasing_id()))
        with_entries = keyed.join(self._entries_in(keyed, column), "_row", "left")
        return with_entries.withColumn(
            column, segment.asNondeterministic()(column, "_entries")
        ).select(*df.columns)

    def _entries_in(self, keyed: DataFrame, column: str) -> DataFrame:
        """For each ``_row``, return the lexicon ``_entries`` whose word is a substring of its text."""
        by_length = keyed.select(
            "_row",
            column,
            explode(array_literal(self._word_lengths, "int")).alias("length"),
        )
        ngrams = array_distinct(char_ngrams(column, col("length")))
        candidates = by_length.select("_row", explode(ngrams).alias("word"))
        matched = lookup(candidates, self._words, "word", "_row")
        return matched.groupBy("_row").agg(
            collect_list(struct("word", "freq")).alias("_entries")
        )


def words_of_postings(postings: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Clean raw postings and replace each description with a ``words`` array, which may be empty."""
    return segmenter.words(clean_text_rows(postings), "description").drop("description")
