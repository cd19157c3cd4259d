"""Turn raw documents into packed training sequences using the `veleta.llm` operators.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. All but the
last preserve the input schema, including extra columns. Any column may be null, duplicate rows are
allowed, and empty input produces empty output.

Usage: `spark-submit corpus_pipeline.py INPUT_FOLDER NEW_OUTPUT_FOLDER`.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from veleta.llm import language, packing, quality, queries, repeats, simhash
from veleta.llm.frames import PassthroughColumns
from veleta.sources.scratch import materialize_step, release


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the corpus languages.

    The model is trained on rows with a `lang` label and applied to all rows.
    """
    return language.filter_by_language_confidence(docs, language.train(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are under 20 words, repetitive, or classified as low quality."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest `doc_id` per cluster."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated passage of 35 or more words and update `n_chars`.

    Documents with all their words removed are dropped. Those with none removed are unchanged.
    """
    passthrough = PassthroughColumns(docs)
    text_col = passthrough["text"]
    n_chars_col = passthrough["n_chars"]
    is_modified = col("n_removed") > 0
    deduped_df = repeats.remove_repeats(passthrough.rows, text=text_col)
    filtered_df = deduped_df.filter(~is_modified | (col("n_removed") < col("n_words")))
    length = when(is_modified, F.length(text_col)).otherwise(col(n_chars_col))
    return passthrough.restore(filtered_df.withColumn(n_chars_col, length))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and position in a packed sequence."""
    return packing.pack(queries.training_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    source_df = docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize_step(stage, spark, docs, sf_dir)
        if previous_df is not source_df:
            release(previous_df)
    return docs


if __name__ == "__main__":
    input_folder, output_folder = sys.argv[1:]
    run(SparkSession.builder.getOrCreate(), input_folder).write.parquet(output_folder)
