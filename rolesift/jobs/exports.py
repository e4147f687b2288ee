"""Export jobs for consumers outside the cluster. Each writes to a new directory and returns the data read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from rolesift.functions.text import format_keyword_list
from rolesift.operators.encoding import encode_by_own_title
from rolesift.operators.postings import clean_text_rows, count_titles, get_top_titles
from rolesift.operators.profiles import TitleProfiles
from rolesift.settings import FEATURED_CLASS, Limits
from rolesift.sources.flat_files import write_csv, write_lines
from rolesift.sources.inputs import (
    materialize_words,
    read_postings,
    read_segmented_postings,
)


def export_postings(
    spark: SparkSession, postings: str, output: str, class_id: int = FEATURED_CLASS
) -> DataFrame:
    """Write the cleaned postings for the title with the given class id as CSV without a header."""
    cleaned_df = clean_text_rows(read_postings(spark, postings))
    selected_titles = get_top_titles(count_titles(cleaned_df), class_id + 1)[class_id:]
    df = cleaned_df.filter(col("title").isin(selected_titles)).withColumn(
        "class_id", lit(class_id).cast("bigint")
    )
    return write_csv(
        df.select("posting_id", "class_id", "title", "education", "description"),
        output,
        header=False,
    )


def export_title_counts(
    spark: SparkSession,
    postings: str,
    lexicon: str,
    output: str,
    limits: Limits = Limits(),
) -> DataFrame:
    """Write the frequent titles with their class ids and posting counts as CSV with a header."""
    profiles = TitleProfiles.from_words(
        read_segmented_postings(spark, postings, lexicon), limits
    )
    return write_csv(profiles.numbered_frequent(), output, header=True)


def export_keywords(
    spark: SparkSession,
    postings: str,
    lexicon: str,
    output: str,
    limits: Limits = Limits(),
) -> DataFrame:
    """Write one tab-separated line per title: its class id and its keywords, quoted as in the models table."""
    keywords_df = TitleProfiles.from_words(
        read_segmented_postings(spark, postings, lexicon), limits
    ).numbered_lists()
    return write_lines(
        keywords_df.select(
            concat_ws("\t", "class_id", format_keyword_list("keywords"))
        ),
        output,
    )


def export_examples(
    spark: SparkSession,
    postings: str,
    lexicon: str,
    output: str,
    class_id: int = FEATURED_CLASS,
    limits: Limits = Limits(),
) -> DataFrame:
    """Write one line per posting: id, class id, a 0/1 label for ``class_id``, and its title's keyword features."""
    words_df = materialize_words(read_segmented_postings(spark, postings, lexicon))
    examples_df = encode_by_own_title(
        words_df, TitleProfiles.from_words(words_df, limits, stored=True), numbered=True
    )
    label = (col("class_id") == class_id).cast("int")
    line = concat_ws(
        ",", "posting_id", "class_id", label, col("features").cast("array<string>")
    )
    return write_lines(examples_df.select(line), output)
