"""Queries that run the operators on full tables with production settings.

Each query takes a Spark session and a directory of ``<name>.parquet`` tables, and returns
a compact summary of the operator's output: ids, counts, scores and checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnotrend.cluster import new_scratch_path
from limnotrend.llm.chat import format_conversations, audit_formatted_conversations
from limnotrend.llm.corpus import in_fold
from limnotrend.llm.exact_dedup import mark_duplicates
from limnotrend.llm.host_reputation import classify_urls, fit_reputations, mentions_any
from limnotrend.llm.lattice import PieceModel
from limnotrend.llm.lm_scoring import score_texts
from limnotrend.llm.mixing import Mix, cyclic_weights
from limnotrend.llm.neighbours import build_index, search
from limnotrend.llm.packing import list_pieces, pack_sequences
from limnotrend.llm.records import read_records, write_records
from limnotrend.llm.simhash import mark_near_duplicates
from limnotrend.llm.tokenizing import Encoder, vocabulary_path
from limnotrend.llm.toxicity import fit_toxicity, score_toxicity
from limnotrend.llm.urls import Rule
from limnotrend.llm.window_classifier import WindowClassifier
from limnotrend.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
MIX_BUDGET = 1.5
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_input(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(table_path(input_dir, table_name))


def token_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as binary token records, then read back each record's token offset, length and checksum."""
    records_dir = output_dir or new_scratch_path(spark, "token-records")
    encoder = Encoder(spark, vocabulary_path("byte_bpe_50k.json"), end_id=0)
    write_records(read_input(spark, input_dir, "documents"), records_dir, encoder)
    return read_records(spark, records_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to the spam-word reputation of its host and related hosts."""
    pages = read_input(spark, input_dir, "pages")
    return classify_urls(
        pages, fit_reputations(pages, mentions_any(F.col("html"))), URL_RULES
    )


def lattice_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's likelihood under a subword model trained with 20% of the documents held out."""
    vocabulary = PieceModel.from_sentencepiece(vocabulary_path("piece_bpe_32k.model"))
    return score_texts(
        read_input(spark, input_dir, "documents"),
        vocabulary,
        in_fold(F.col("doc_id"), 1, 5),
    )


def production_mix(docs: DataFrame) -> Mix:
    """Build a mix with cyclic source weights 3, 1, 2, a budget of 1.5x the corpus and at most two uses per document."""
    return Mix(docs, cyclic_weights([3, 1, 2]), [MIX_BUDGET], max_repeats=2)


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with the size and target of its source."""
    counts = production_mix(read_input(spark, input_dir, "documents")).counts(
        MIX_BUDGET
    )
    return counts.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def nearest_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_input(spark, input_dir, "embeddings")
    return search(build_index(vectors), vectors.filter("vec_id % 100 = 0"))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and report what parsing and the loss mask recover from each."""
    return audit_formatted_conversations(format_conversations(turns))


def production_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 4,096 subword tokens, using id 2 as the end-of-document token."""
    return pack_sequences(
        docs,
        Encoder(docs.sparkSession, vocabulary_path("word_bpe_49k.json"), end_id=2),
        4096,
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack all documents into sequences and return the position of each document piece."""
    return list_pieces(production_sequences(read_input(spark, input_dir, "documents")))


def exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the document to keep."""
    marked = mark_duplicates(read_input(spark, input_dir, "documents"))
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    marked = mark_near_duplicates(
        read_input(spark, input_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return marked.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def _is_toxicity_holdout() -> Column:
    return in_fold(F.col("doc_id"), 2, 4)


def production_toxicity_model(spark: SparkSession, input_dir: str) -> WindowClassifier:
    """Train the toxicity classifier on 75% of the labelled documents."""
    train_labels = read_input(spark, input_dir, "labels").filter(
        ~_is_toxicity_holdout()
    )
    return fit_toxicity(read_input(spark, input_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scores = score_toxicity(
        read_input(spark, input_dir, "documents"),
        production_toxicity_model(spark, input_dir),
    )
    return scores.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )
