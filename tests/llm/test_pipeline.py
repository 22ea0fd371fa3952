from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text

SCHEMA = "doc_id long, text string, source string"
CLEAN = {doc_id: generate_text(doc_id, 300) for doc_id in range(100, 220)}
# "Grumbler" is a placeholder for a toxic term.
TOXIC = {
    doc_id: f"{generate_text(doc_id, 30)} grumbler {generate_text(-doc_id, 30)}"
    for doc_id in range(300, 340)
}
DUPLICATES = {
    50: CLEAN[100].upper(),
    500: generate_text(1, 5000),
    501: generate_text(1, 5000) + " more",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None)
        for doc_id, text in [*(CLEAN | TOXIC | DUPLICATES).items(), *EDGE_CASE_TEXTS]
    ]
    make_documents(spark, rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in CLEAN | TOXIC if doc_id % 10]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_pipeline_drops_toxic_and_duplicate_documents_and_packs_the_rest(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    doc_counts = Counter(piece.doc_id for piece in pieces if piece.start == 0)
    assert set(doc_counts) == {*CLEAN, 500, 2, 4, None, -5, 6, 7, 8}
    assert {doc_counts[doc_id] for doc_id in CLEAN} == {1, 2}
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in pieces if piece.start == 0
    )
