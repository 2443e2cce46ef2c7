"""Search, repeated passages and tokenizer alignment against brute force, on small invented tables with odd rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest

from harrier.llm import token_alignment
from harrier.llm.ranked_search import rank_documents, share_sums, terms_of
from harrier.llm.repeated_passages import Powers, remove_repeats, run_hashes
from harrier.llm.token_alignment import Aligner, align_documents, open_run, pack_run

DOCS = "doc_id long, text string"


def words(n: int, seed: int, kinds: int = 5000) -> list[str]:
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, kinds, n)]


def without_repeats(docs: list[tuple[int, str | None]], window: int = 50) -> dict:
    first: dict[tuple, int] = {}
    split = {i: (t or "").split() for i, t in docs}
    for i in sorted(split):
        for s in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][s:s + window]), i)
    out = {}
    for i, w in split.items():
        gone = {at for s in range(len(w) - window + 1) if first[tuple(w[s:s + window])] < i for at in range(s, s + window)}
        out[i] = (len(w), len(gone), " ".join(x for at, x in enumerate(w) if at not in gone))
    return out


def test_repeated_passages_equal_brute_force(spark):
    passage, other = words(80, 1), words(200, 2)
    docs = [(0, " ".join(words(33, 3) + passage + words(10, 4)))]
    docs += [(i, " ".join(words(i, 10 + i) + passage[i % 31:] + other[i:i + 60] + words(7, 50 + i))) for i in range(1, 40)]
    docs += [(50, " ".join(other)), (51, " \t ".join(other)), (52, docs[5][1]), (53, docs[5][1]), (54, None), (55, ""),
             (56, " ".join(passage[:49])), (57, "\n".join(passage[30:] + passage[:50])), (58, " ".join(["same"] * 300)),
             (59, " ".join(["same"] * 120)), (60, "é " * 60), (61, "é " * 60)]
    df = spark.createDataFrame([(*d, "x") for d in docs], DOCS + ", run string")
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in remove_repeats(df).collect()}
    assert got == without_repeats(docs)


def test_repeated_passages_keep_rows_without_an_earlier_document(spark):
    text = " ".join(words(70, 5))
    rows = [(None, text), (3, text), (3, text), (3, "other " + text), (4, text)]
    got = sorted((r["doc_id"] or -1, r["n_removed"]) for r in remove_repeats(spark.createDataFrame(rows, DOCS)).collect())
    assert got == [(-1, 0), (3, 0), (3, 0), (3, 0), (4, 70)]
    assert remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_run_hashes_do_not_depend_on_place():
    w = [x.encode() for x in words(70_000, 6)]
    long, part = run_hashes(w, Powers()), run_hashes(w[65_500:66_000], Powers())
    assert len(long) == len(w) - 24 and len(set(long.tolist())) == len(long)
    assert (long[65_500:65_500 + len(part)] == part).all()


def ranked(docs, queries, top: int) -> set:
    held = [(i, Counter(terms_of((t or "").encode()))) for i, t in docs if i is not None]
    held = [(i, c) for i, c in held if c]
    total = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in queries:
        scores = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms_of((text or "").encode())))
            scores += [(-score, i)] if score else []
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)}
    return out


def test_ranked_search_equals_brute_force(spark):
    docs = [(i, " ".join(words(5 + i % 90, i, 60))) for i in range(400)] + [(400, None), (401, "-- !"), (402, "ÉCOLE École w1")]
    docs += [(500 + i, docs[3][1]) for i in range(15)]  # ties
    queries = [(i, " ".join(words(9, 1000 + i // 2, 60))) for i in range(30)] + [(40, None), (41, "École"), (42, "unseen")]
    df = spark.createDataFrame([(*d, 0) for d in [*docs, (None, "w1")]], DOCS + ", rank int").repartition(5)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    assert {tuple(r) for r in rank_documents(df, asked, 7).collect()} == ranked(docs, queries, 7)
    assert rank_documents(df.limit(0), asked).count() == 0
    assert rank_documents(df, asked.limit(0)).count() == 0


def test_shared_sums_save_work_and_add_up():
    queries = [[0, 1, 2, 3, 4], [0, 1, 2, 3, 5], [0, 1, 2, 6], [0, 1, 2, 3, 4], [7]]
    sums = share_sums(queries, 8)
    assert sums.groups < 8 and len(sums.parts) < sum(map(len, queries)) / 2
    values = np.arange(1, 9) ** 3
    (first, totals), = sums.totals(np.arange(8), np.zeros(8, int), values, 1)
    assert first == 0 and totals[:, 0].tolist() == [sum(values[q]) for q in queries]


@pytest.fixture(scope="module")
def vocabularies() -> tuple[str, str]:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


TEXTS = ["The cat sat.", "  two  spaces \n\n and lines\t ", "<|endoftext|> is text", "naïve 北京 🙂 é", "x" * 300, " ", "\n",
         "a 　 b", "it's John's  1234567", "The cat sat. The cat ran."]


def test_chunks_align_like_whole_texts(vocabularies):
    cut, whole = Aligner(*vocabularies), Aligner(*vocabularies)
    whole.whole = True
    assert sum(len(cut.chunks(t)) for t in TEXTS) > 15
    for a, b in zip(cut.texts(TEXTS), whole.texts(TEXTS), strict=True):
        assert a[0] == b[0] and a[1].tolist() == b[1].tolist() and a[2].tolist() == b[2].tolist()


def test_alignment_counts_pairs_over_all_documents(spark, vocabularies):
    texts = [*TEXTS, TEXTS[0], None, "", "holds ▁ a marker"]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], DOCS + ", n_a int").repartition(4)
    got = {r["doc_id"]: r for r in align_documents(df, *vocabularies).collect()}
    links = [found[1].tolist() if found else [] for found in Aligner(*vocabularies).texts([t or "" for t in texts])]
    held = Counter(p for pairs in links for p in set(pairs))
    most: dict[int, int] = {}
    for pair, n in held.items():
        most[pair >> 16] = max(n, most.get(pair >> 16, 0))
    for i, pairs in enumerate(links):
        assert (got[i]["n_links"], got[i]["count_sum"]) == (len(pairs), sum(held[p] for p in pairs))
        assert got[i]["n_best"] == sum(held[p] == most[p >> 16] for p in pairs)
    assert [got[i]["groups_sha256"] for i in (11, 12, 13)] == ["", "", ""]
    assert align_documents(df.limit(0), *vocabularies).count() == 0


def test_alignment_is_the_same_however_many_runs_are_merged(spark, vocabularies, monkeypatch):
    df = spark.createDataFrame([(i, TEXTS[i % len(TEXTS)]) for i in range(40)], "doc_id long, text string").repartition(8)
    once = sorted(align_documents(df, *vocabularies).collect())
    monkeypatch.setattr(token_alignment, "MERGED_RUNS", 1)
    assert sorted(align_documents(df, *vocabularies).collect()) == once


def test_runs_come_back_whole():
    pairs, docs, times = np.array([3, 3, 2**32 - 1], np.uint32), np.array([0, 9, 4]), np.array([1, 2, 3])
    assert open_run(pack_run(pairs, docs, times)).tolist() == [pairs.tolist(), docs.tolist(), times.tolist()]
