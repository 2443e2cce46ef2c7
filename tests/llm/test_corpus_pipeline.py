"""The corpus pipeline from end to end, on the smallest tables."""

from __future__ import annotations

from corpus_pipeline import run
from harrier.llm.decontaminate import find_contaminated


def test_what_is_left_is_encoded_without_copies_or_benchmark_items(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    bench = spark.read.parquet(f"{sf_small}/benchmark.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    left = run(spark, sf_small).collect()
    ids = [r["doc_id"] for r in left]
    assert len(set(ids)) == len(ids) and set(ids) <= set(texts)
    assert len(ids) >= len(set(texts.values())) / 2  # most documents are clean
    whole = [texts[i] for i in ids if texts[i]]
    assert len(set(whole)) == len(whole)
    assert all(len(r["token_ids"]) == r["n_tokens"] for r in left)
    leaks = {r["doc_id"] for r in find_contaminated(docs.where(docs["doc_id"].isin(ids)), bench).collect()}
    assert not leaks
