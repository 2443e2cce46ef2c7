"""Small invented tables, with nulls, empty texts, ties and repeated rows, against brute force and round trips."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from harrier.llm import near_documents
from harrier.llm.chat import conversation_digests, escape, format_conversations, unescape
from harrier.llm.decontaminate import drop_contaminated, find_contaminated
from harrier.llm.main_text import extract_main_text, text_blocks
from harrier.llm.near_documents import keep_one_per_group, near_duplicates
from harrier.llm.near_lines import drop_repeated_lines, group_lines, near_line_pairs
from harrier.llm.near_vectors import near_duplicate_vectors
from harrier.llm.sharding import assign_shards
from harrier.llm.token_files import TokenReader, TokenWriter, word_encoder
from harrier.llm.toxicity import chain_marginals, score_toxicity, train, words_of
from harrier.llm.unigram import UnigramModel

DOCS = "doc_id long, text string"
rng = np.random.default_rng(5)
VOCABULARY = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(400)]


def prose(n: int, seed: int) -> list[str]:
    return list(np.random.default_rng(seed).choice(VOCABULARY, n))


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_shards_are_balanced_and_gapless(spark):
    rows = [(i, "x" * int(n)) for i, n in enumerate(rng.integers(0, 90, 300))] + [(None, None), (5, "é"), (5, "é")]
    got = assign_shards(spark.createDataFrame(rows, DOCS), 4).toPandas()
    assert len(got) == len(rows)
    sizes = got.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 2 * 98
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert assign_shards(spark.createDataFrame([], DOCS), 4).count() == 0


def test_chat_round_trip(spark):
    # Invented chat turns, some made of control strings.
    turns = [(1, 0, "user", "a\\<|end|>"), (1, 1, "assistant", "<|turn|>\\"), (2, 0, "assistant", None), (3, 0, None, "x"),
             (3, 0, None, "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in conversation_digests(format_conversations(df)).collect()}
    import hashlib
    said = "user\na\\<|end|>\nassistant\n<|turn|>\\\n"
    assert got[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256("<|turn|>\\".encode()).hexdigest()
    assert (got[1]["valid"], got[2]["valid"], got[3]["n_turns"], got[2]["loss_chars"]) == (True, False, 2, 0)
    same = df.where("text is not null").select("text", unescape(escape(df["text"])).alias("back"))
    assert all(r["text"] == r["back"] for r in same.collect())


def test_token_file_reads_single_documents_and_finds_damage():
    out = pa.BufferOutputStream()
    writer = TokenWriter(out, frame_bytes=64)
    documents = [(None, np.arange(3)), (4, np.arange(0)), (4, np.arange(100)), (9, np.array([2**32 - 1]))]
    for key, ids in documents:
        writer.add(key, ids)
    writer.close()
    data = out.getvalue().to_pybytes()
    reader = TokenReader(pa.BufferReader(data))
    assert [(k, i.tolist()) for k, i in reader] == [(k, i.tolist()) for k, i in documents]
    assert reader.document(2).tolist() == list(range(100))
    broken = bytearray(data)
    broken[int(reader.offsets[1]) - 1] ^= 1
    with pytest.raises(Exception):
        list(TokenReader(pa.BufferReader(bytes(broken))))


def test_words_encode_as_in_whole_texts():
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", " ", "a\0b \0 c\0", "\t x\x85y z ", "It's ,\" don't.\n\n'S", " ".join(prose(900, 1)), "É e\u0301 ß日本"]
    want = [Tokenizer.from_file(file).encode(t, add_special_tokens=False).ids for t in texts]
    encode = word_encoder(file, cached_words=3)
    assert [i.tolist() for i in encode(texts)] == [i.tolist() for i in encode(texts)] == want


def test_unigram_finds_the_best_segmentation():
    pieces = [("▁", -3.0, 256), ("a", -2.0, 257), ("b", -2.5, 258), ("ab", -3.1, 259), ("▁ab", -4.0, 260), ("ba", -4.4, 261)]
    model = UnigramModel(pieces, list(range(256)))
    score = {i: s for _, s, i in pieces}

    def best(text: str) -> float:
        return 0.0 if not text else max(
            [s + best(text[len(p):]) for p, s, _ in pieces if text.startswith(p)], default=-1e9)

    for text in ("ab", "abba", "babab", "aabbab"):
        assert sum(score[i] for i in model.segment("▁" + text)) == pytest.approx(best("▁" + text))
    for text in ("", " ", "a  b ", "ü\n▁ab▁", "日本 ab\x00"):
        assert model.decode(model.encode(text)) == text


def test_unigram_remembers_frequent_words_only(monkeypatch):
    monkeypatch.setattr("harrier.llm.unigram.CACHED_WORDS", 1000)
    model = UnigramModel([("▁", -3.0, 256), ("a", -2.0, 257)], list(range(256)))
    found, segment = [], model.segment
    model.segment = lambda word: found.append(word) or segment(word)
    for n in range(0, 10_000, 100):
        assert model.decode(model.encode(text := " ".join(["a", "aa", *map(str, range(n, n + 100))]))) == text
    assert found.count("▁aa") == 1
    assert len(model.cache) + len(model.older) <= 2000


def test_chain_marginals_equal_enumeration():
    lean, move = np.array([0.4, -1.0, 2.0]), np.array([[0.0, 0.0], [-0.3, 0.9]])
    total, toxic = 0.0, np.zeros(3)
    for path in np.ndindex(2, 2, 2):
        weight = np.exp(lean @ path + move[path[0], path[1]] + move[path[1], path[2]])
        total, toxic = total + weight, toxic + weight * np.array(path)
    assert chain_marginals([lean], move)[0] == pytest.approx(toxic / total)


def test_toxic_words_are_tagged(spark):
    texts, labels = [], []
    for i in range(160):
        words = prose(40, i)
        if i % 2:
            words[i % 40] = words[(i * 7) % 40] = "zzgrump" + "abc"[i % 3]  # an invented insult with endings
        texts.append(words)
        labels.append(i % 2)
    model = train(texts[:120], np.array(labels[:120], float))
    rows = [(i, " ".join(t)) for i, t in enumerate(texts[120:])] + [(None, None), (99, "")]
    got = score_toxicity(spark.createDataFrame(rows, DOCS), model).collect()
    assert [r["toxicity"] >= 0.7 for r in got] == [bool(x) for x in labels[120:]] + [False, False]
    span = got[1]["toxic_spans"][0]
    assert words_of(got[1]["text"][span["start"]:span["end"]])[0].startswith("zzgrump")


def test_near_documents_match_brute_force(spark, monkeypatch):
    rows = []
    for group in range(12):
        base = prose(60, 100 + group)
        for copy in range(4):
            words = list(base)
            for at in rng.integers(0, 60, copy):
                words[at] = "changed"
            rows.append((len(rows), " ".join(words)))
    rows += [(900, None), (901, ""), (902, "two words"), (903, "Two WORDS"), (903, "Two WORDS")]
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    low = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    low[a] = low[b] = min(low[a], low[b])
    docs = spark.createDataFrame(rows, DOCS)
    got = near_duplicates(docs, width=4).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in got} == low
    monkeypatch.setattr(near_documents, "BLOCK", 3)
    swept = near_duplicates(docs, width=4, hub_rounds=0).collect()
    assert {r["doc_id"]: r["component_id"] for r in swept} == low
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
    assert keep_one_per_group(docs, width=4).count() == len(set(low.values()))


def test_line_pairs_match_brute_force(spark):
    lines = set()
    for i in range(12):
        line = " ".join(prose(7, i))
        for _ in range(5):
            chars = list(line)
            for _ in range(int(rng.integers(0, 4))):
                at = int(rng.integers(0, len(chars)))
                chars[at:at + int(rng.integers(0, 2))] = list("Q" * int(rng.integers(0, 2)))
            lines.add("".join(chars))
    names = sorted(lines)
    df = spark.createDataFrame([(i, x, len(x)) for i, x in enumerate(names)], "line_id long, line string, size int")
    got = {(r[0], r[1]): r[2] for r in near_line_pairs(df).collect()}
    want = {(i, j): d for j in range(len(names)) for i in range(j) if (d := distance(names[i], names[j])) <= 2}
    assert got == want and want


def test_repeated_lines_of_every_length_go(spark):
    long = "this line is long enough to be compared with others"
    docs = spark.createDataFrame([
        (1, f"{long}\n\nok"), (2, f"{long}!\nok\n\nok!\n \nown"), (3, long), (4, None), (None, long)], DOCS)
    got = {(r["doc_id"], r["text"]) for r in drop_repeated_lines(docs).collect()}
    assert got == {(1, f"{long}\n\nok"), (2, "\nok!\n \nown"), (4, None), (None, long)}
    rows = group_lines(docs.where("doc_id = 2")).collect()
    assert sorted((r["line_no"], r["kept"]) for r in rows) == [(0, True), (1, True), (3, True), (5, True)]


def test_benchmark_items_are_found(spark):
    item = prose(30, 1)
    edited = item[:12] + ["other"] + item[13:]
    rows = [(1, " ".join(prose(50, 2) + item + prose(9, 3))), (2, " ".join(edited).upper()), (3, " ".join(prose(80, 4))),
            (4, None), (5, ""), (None, " ".join(item))]
    docs = spark.createDataFrame(rows, DOCS)
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["first_word"] for r in find_contaminated(docs, bench).collect()}
    assert got == {(1, 7): 50, (2, 7): 0, (None, 7): 0}
    assert {r["doc_id"] for r in drop_contaminated(docs, bench).collect()} == {3, 4, 5, None}


def test_no_window_similar_to_an_item_is_lost(spark):
    """Documents that hold part of an item and go on differently, or repeat its words, against all windows."""
    from collections import Counter

    items = [prose(int(n), 700 + i) for i, n in enumerate(rng.integers(15, 60, 40))] + [prose(3, 9) * 8]
    rows = []
    for i, item in enumerate(items):
        for share in (0.7, 0.8, 0.85, 0.9):
            kept = round(len(item) * share)
            rows += [prose(5, i) + item[:kept] + prose(40, len(rows)), prose(40, len(rows)) + item[-kept:]]
        rows.append(item[:9] + ["more"] + item[9:])

    def grams(w: list[str]) -> list[tuple]:
        return [tuple(w[k:k + 5]) for k in range(len(w) - 4)]

    want = {}
    for d, doc in enumerate(rows):
        for i, item in enumerate(items):
            inside, asked = grams(doc), grams(item)
            best = max(2 * (Counter(w) & Counter(asked)).total() / (len(w) + len(asked))
                       for w in (inside[k:k + len(asked)] for k in range(len(inside))))
            if best >= 0.8:
                want[d, i] = best
    docs = spark.createDataFrame([(d, " ".join(w)) for d, w in enumerate(rows)], DOCS)
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["similarity"] for r in find_contaminated(docs, bench).collect()}
    assert got == pytest.approx(want)


def test_a_long_text_that_repeats_an_item_is_compared_in_one_sweep(spark):
    item = prose(30, 41)
    docs = spark.createDataFrame([(1, " ".join(prose(7, 42) + item[:12] * 8000)), (2, " ".join(item[:12] * 3))], DOCS)
    bench = spark.createDataFrame([(7, " ".join(item[:12] * 3)), (8, " ".join(item))], "item_id long, text string")
    got = {tuple(r) for r in find_contaminated(docs, bench).collect()}
    assert got == {(1, 7, 1.0, 7), (2, 7, 1.0, 0)}


def test_site_parts_and_repeated_branches_are_removed(spark):
    page = ("<nav>menu</nav><div class='box'>same on all</div><div class='story'>Own &amp; text\n {0}<p>more {0}</div>"
            "<form>f</form><script>1</script><footer>c</footer>")
    rows = [(f"http://h/{i}", page.format(i)) for i in range(8)] + [(None, None), ("http://one/1", "<p>a<br>b")]
    got = extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()
    text = {r["url"]: r["text"] for r in got}
    assert text["http://h/3"] == "Own & text 3\nmore 3"
    assert (text[None], text["http://one/1"]) == ("", "a b")
    assert text_blocks("<main><p>x</p></main><p>y</p>") == [("/main/p", "x")]


def test_vectors_match_brute_force(spark):
    v = rng.standard_normal((40, 8))
    v = np.concatenate([v, v[:15] + 0.05 * rng.standard_normal((15, 8)), v[:3]])
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(90, None), (91, [0.0] * 8), (92, [float("nan")] * 8), (93, [1.0])]
    unit = v / np.linalg.norm(v, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    got = {r["vec_id"]: r for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i]["n_links"] for i in range(len(v))] == (linked.sum(1) - 1).tolist()
    low = np.arange(len(v))
    for _ in v:
        low = np.array([low[row].min() for row in linked])
    assert [got[i]["component_id"] for i in range(len(v))] == low.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (90, 91, 92, 93))


def test_a_large_group_does_not_hide_missed_pairs(spark):
    draw = np.random.default_rng(8)
    v = draw.standard_normal((6000, 64))
    twins = v[:1500] + 0.3 * draw.standard_normal((1500, 64))  # cosines of about 0.958
    group = draw.standard_normal(64) + 0.05 * draw.standard_normal((2500, 64))
    v = np.concatenate([v, twins, group])
    unit = v / np.linalg.norm(v, axis=1)[:, None]
    want = (unit @ unit.T >= 0.95).sum(1) - 1
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    few = {"refinements": 0, "wanted_recall": 0.995}
    got = near_duplicate_vectors(vectors, **few).toPandas().set_index("vec_id")["n_links"].sort_index().to_numpy()
    linked = (want > 0) & (np.arange(len(v)) < 7500)
    assert (got[linked] == want[linked]).mean() >= 0.99
    with pytest.raises(RuntimeError, match="are wanted"):
        near_duplicate_vectors(vectors, max_attempts=1, **few)


@pytest.mark.parametrize("page", [
    '<body class="right-sidebar single"><p>Some text</p></body>',
    '<div class="page no-ads"><p>Some text</p></div>',
    '<article class="share-enabled"><p>Some text</p></article>',
    '<form action="/x"><nav>Menu</nav><p>Some text</p></form>',
    '<p>Some <span class="ad">buy now</span> text</p>',
    '<p><span>Some <span class="x">text</span></span></p><div class="sidebar">Ad</div>',
    '<div>' * 3000 + '<p>Some text</p>',
])
def test_names_of_a_pages_frame_do_not_remove_its_text(page):
    assert [text for _, text in text_blocks(page)] == ["Some text"]


def test_pages_keep_columns_with_any_name(spark):
    rows = spark.createDataFrame([("http://a/1", "<p>x</p>", "h", "n")], "url string, html string, host string, nodes string")
    row = extract_main_text(rows).first()
    assert (row["host"], row["nodes"], row["text"]) == ("h", "n", "x")


def test_workers_give_back_what_they_freed():
    # Many small blocks with one in use above them: the C library keeps them all when they are freed.
    code = """
import os
from harrier.llm.common import free_worker_memory

def used():
    return int(open("/proc/self/statm").read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6

blocks = [bytearray(b"x" * 4000) for _ in range(50_000)]
last = blocks[-1]
del blocks
before = used()
free_worker_memory()
print(before - used())
"""
    root = Path(near_documents.__file__).parents[2]
    run = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True, cwd=root)
    assert float(run.stdout) > 100
