"""Build packed training sequences from raw documents: ``spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR``.

Each stage takes a session, the previous stage's output and the input directory. Its result is
materialised as Parquet in the cluster's shared directory and read back by the next stage, so losing
an executor only reruns that executor's tasks. All stages except the last preserve their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from limnotrend.cluster import materialise
from limnotrend.llm import queries
from limnotrend.llm.exact_dedup import drop_duplicates
from limnotrend.llm.packing import list_pieces
from limnotrend.llm.simhash import drop_near_duplicates
from limnotrend.llm.toxicity import drop_toxic
from limnotrend.session import build_session


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Null and empty texts are neutral."""
    return drop_toxic(docs, queries.production_toxicity_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id. Null text counts as empty."""
    return drop_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per cluster of similar SimHashes. Texts without words form one cluster."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times to match the source weights, preserving ids. Null counts as its own source."""
    return queries.production_mix(docs).rows(queries.MIX_BUDGET)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return the sequence pieces. A null text yields only an end token."""
    return list_pieces(queries.production_sequences(docs))


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_documents),
]


def select_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages before packing and return the resulting documents."""
    docs = queries.read_input(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir), f"after-{name}")
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the pieces of the packed sequences."""
    name, stage = STAGES[-1]
    return materialise(
        stage(spark, select_documents(spark, sf_dir), sf_dir), f"after-{name}"
    )


def main() -> None:
    """Run the pipeline and write the packed sequences with their ids and boundaries."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "input_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences")
    args = parser.parse_args()
    queries.production_sequences(
        select_documents(build_session(), args.input_dir)
    ).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
