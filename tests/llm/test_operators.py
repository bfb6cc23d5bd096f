"""Training-data operators against brute force, exact round trips and held-out labels, on small rows the tests build."""

import json
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.chat import format_conversations, read_turns, trained_text
from ledgerloom.llm.embedding_links import embedding_links
from ledgerloom.llm.line_dedup import drop_repeated_lines
from ledgerloom.llm.ngram_jaccard import ngram_jaccard_groups
from ledgerloom.llm.packing import pack_documents, plan_packs
from ledgerloom.llm.quality import fit_quality_model, score_quality
from ledgerloom.llm.spot_signatures import fingerprint, likeness, near_duplicates
from ledgerloom.llm.token_counts import LongestMatch, token_counts
from ledgerloom.llm.token_files import Decoder, canonical_codes, code_lengths, encode_block, token_file_index, write_token_files, read_token_files
from ledgerloom.llm.tokens import WordEncoder
from ledgerloom.llm.word_table import bpe_decode, bpe_encode
from ledgerloom.session import scratch_path

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, key string, node long, page long, n long, score string"


def _texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=n)) for n in (1, 3, 7, 40, 200, 3000)]
    near = []
    for text in base[3:]:
        for edits in (1, 2, 5):
            changed = text.split(" ")
            for _ in range(edits):
                changed[rng.randrange(len(changed))] = "new"
            near.append(" ".join(changed))
    odd = [None, "", "  \n\t", "A b\x0bC", "a B c", "<|endoftext|> I'LL 12³ ΑΣ.", "é é a\x1cb\x00 　x", "🙂🙂 🙂!"]
    return base + near + odd + base[:4]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "k", 1, 2, 3, "s") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text, width):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in low).split(" ") if w]
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def _least_reachable(links, ids):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (2, 50)])
def test_ngram_groups_match_all_pairs(docs, width, percent):
    sets = {r.doc_id: _shingles(r.text, width) for r in docs.collect()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    group = _least_reachable(links, sets)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_jaccard_groups(docs, width, percent).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}


def test_ngram_groups_of_rows_without_id_and_of_no_rows(spark, empty):
    rows = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (4, "a b c"), (4, "a b c")], "doc_id long, text string")
    found = sorted((r.doc_id or -1, r.component_id) for r in ngram_jaccard_groups(rows).collect())
    assert found == [(-1, None), (4, 4), (4, 4), (5, 4)]
    assert ngram_jaccard_groups(empty).count() == 0


def test_repeated_passages_go_and_the_first_stays(spark, empty):
    passage = "\n".join(" ".join(f"w{k}{j}" for j in range(20)) for k in range(3))
    rows = [(1, f"one\n{passage}\ntwo"), (2, f"three\n\n{passage}"), (3, passage), (4, "one"), (5, None), (6, ""), (None, passage)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, first_line string")
    found = {r.doc_id: r.text for r in drop_repeated_lines(table).collect()}
    assert found == {1: rows[0][1], 2: "three\n", 3: "", 4: "one", 5: None, 6: "", None: passage}
    assert drop_repeated_lines(empty).count() == 0


def test_repeated_passages_go_to_their_last_line(spark):
    long, short = " ".join(f"a{k}" for k in range(60)), " ".join(f"b{k}" for k in range(45))
    rows = [(1, f"{long}\n{short}\nx"), (2, f"y\n{long}\n{short}"), (3, f"{short}\n{long}")]
    found = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "y", 3: short}


def test_exactly_the_lines_of_repeated_passages_go(spark):
    rng = random.Random(4)
    kinds = [" ".join(f"{k}w{j}" for j in range(n)) for k, n in enumerate((1, 2, 3, 5, 8, 12, 4, 0))]
    texts = [[rng.choice(kinds) for _ in range(rng.randint(1, 14))] for _ in range(60)]
    seen, gone = {}, {i: set() for i in range(len(texts))}
    for i, lines in enumerate(texts):
        full = [k for k, t in enumerate(lines) if t]
        for a in range(len(full)):
            for b in range(a, len(full)):
                passage = tuple(lines[k] for k in full[a:b + 1])
                if sum(len(t.split()) for t in passage) >= 10 and seen.setdefault(passage, (i, a)) != (i, a):
                    gone[i] |= set(full[a:b + 1])
    table = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: [t for t in r.text.split("\n") if t] for r in drop_repeated_lines(table, min_words=10).collect()}
    assert found == {i: [t for k, t in enumerate(lines) if t and k not in gone[i]] for i, lines in enumerate(texts)}


def test_encoding_and_decoding_match_the_tokenizer(docs, empty):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    found = {r.doc_id: (r.ids, r.text) for r in bpe_decode(bpe_encode(docs, TOKENIZER), TOKENIZER).collect()}
    for row in docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert found[row.doc_id] == (ids, tokenizer.decode(ids, skip_special_tokens=False))
    assert bpe_encode(empty, TOKENIZER).count() == 0


def test_encoding_keeps_missing_and_negative_document_ids(spark):
    table = spark.createDataFrame([(None, "one"), (-1, "two words"), (0, "")], "doc_id long, text string").coalesce(1)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in ((None, "one"), (-1, "two words"), (0, ""))}
    assert {r.doc_id: r.ids for r in bpe_encode(table, TOKENIZER).collect()} == expected


def test_words_that_differ_in_case_keep_their_own_ids(spark):
    # Some small letters compose with a following accent and their capitals do not, or the other way round.
    texts = ["H\u0331 h\u0331 J\u030c j\u030c", "j\u030c J\u030c h\u0331 H\u0331", "<|ENDOFTEXT|> <|endoftext|>", "The the THE"]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.ids for r in bpe_encode(table, TOKENIZER).collect()} == dict(enumerate(ids))
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    assert np.concatenate([found for _, found, _ in encoder.encode(pa.array(texts))]).tolist() == sum(ids, [])


def test_quality_of_unseen_documents(spark, empty):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(30)]
        rows.append((i, " ".join(w + "!!" for w in words) if i % 4 == 0 else " ".join(words)))
    table = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(5, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(table, fit_quality_model(table, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 > 0) for i in range(300, 400))
    assert 0 <= scores[900] == scores[901] <= 1
    assert score_quality(empty, fit_quality_model(empty, labels)).count() == 0


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((30, 32))
    vectors = np.concatenate([centres, centres[:10] + 0.1 * rng.standard_normal((10, 32)), np.repeat(centres[:1], 20, 0)])
    rows = [(i, v.astype("float32").tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(100, None, 0), (101, [0.0] * 32, 0), (102, [None] + [1.0] * 31, 0), (103, [float("nan")] * 32, 0), (104, rows[0][1], None), (105, [1.0], 0), rows[0]]
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = [(a, b) for a in range(len(rows)) for b in range(a) if (a - b) % 2 == 0 and unit[a] @ unit[b] >= 0.93]
    group = _least_reachable(links, range(len(rows)))
    degree = np.bincount(np.array(links).ravel(), minlength=len(rows))
    assert found == {i: (degree[i], group[i]) for i in range(len(rows))} | {i: (0, i) for i in range(100, 106)}


@pytest.mark.parametrize("used", [0, 1, 2, 50, 3000])
def test_codes_are_short_enough_and_decode(used):
    counts = np.zeros(5000, np.int64)
    counts[:used] = 2 ** np.minimum(np.arange(used), 40)
    lengths = code_lengths(counts)
    assert lengths.max() <= 16 and (not used or (0.5 ** lengths[lengths > 0]).sum() <= 1)
    ids = np.random.default_rng(0).integers(0, max(used, 1), 2000 if used else 0)
    bits, lanes = encode_block(ids, lengths, canonical_codes(lengths))
    assert (Decoder(lengths).block(bits, lanes, len(ids)) == ids).all()


def test_codes_of_a_large_vocabulary_decode():
    lengths = code_lengths(np.ones(256_000, np.int64), 18)
    ids = np.random.default_rng(0).permutation(256_000)
    bits, lanes = encode_block(ids, lengths, canonical_codes(lengths))
    assert (Decoder(lengths).block(bits, lanes, len(ids)) == ids).all()


def test_token_files_give_back_all_ids(spark, docs, empty):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    path = scratch_path(spark, "tokens-under-test")
    write_token_files(docs, path, TOKENIZER, end_id=2)
    index = {r.doc_id: r for r in token_file_index(spark, path).collect()}
    ids = {r.doc_id: r.ids for r in read_token_files(spark, path).collect()}
    at = 0
    for row in docs.orderBy("doc_id").collect():
        own = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        assert ids[row.doc_id] == own
        assert tuple(index[row.doc_id]) == (row.doc_id, at, len(own), zlib.crc32(np.array(own, "<u4").tobytes()))
        at += len(own)
    write_token_files(empty, path + "-empty", TOKENIZER)
    assert token_file_index(spark, path + "-empty").count() == 0


def test_longest_match_counts(docs, empty):
    rng = random.Random(2)
    for _ in range(300):
        pieces = {bytes(rng.choices(b"abc", k=rng.randint(1, 5))) for _ in range(6)}
        word = bytes(rng.choices(b"abc", k=12))
        count, left = 0, word
        while left:
            best = max((p for p in pieces if left.startswith(p)), key=len, default=None)
            count, left = (count + 1, left[len(best):]) if best else (1, b"")
        assert LongestMatch(pieces).count(word) == count
    counts = {r.doc_id: r.n_tokens for r in token_counts(docs, TOKENIZER).collect()}
    assert len(counts) == docs.count() and counts[15] == 0
    assert token_counts(empty, TOKENIZER).count() == 0


def test_token_counts_respect_word_ends(spark):
    with open(TOKENIZER, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    rng = random.Random(6)
    words = ["thre", "three", "a", *("".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 12))) for _ in range(500))]

    def pieces(word):
        count, at = 0, 0
        while at < len(word):
            at = next(e for e in range(len(word), at, -1) if word[at:e] + "</w>" * (e == len(word)) in vocabulary)
            count += 1
        return count

    found = {r.doc_id: r.n_tokens for r in token_counts(spark.createDataFrame(list(enumerate(words)), "doc_id long, text string"), TOKENIZER).collect()}
    assert found == {i: pieces(w) for i, w in enumerate(words)}


def test_fingerprints_find_the_pairs_that_all_pairs_find(docs):
    prints = docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint")).cache()
    different = {r.fingerprint for r in prints.collect()} - {""}
    sets = {p: set(p.split(" ")) for p in different}
    pairs = {frozenset((a, b)) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert {frozenset((r.a, r.b)) for r in near_duplicates(prints).collect()} == pairs
    same = prints.select(likeness(F.col("fingerprint"), F.col("fingerprint")).alias("x")).distinct().collect()
    assert [r.x for r in same] == [1.0]


def test_conversations_read_back_exactly(spark):
    # Made-up turns that try to look like the format's own marks.
    rows = [(1, 2, "assistant", "<|end|>\n<|user|>\n"), (1, 0, "user", "\\|\\!|\\\\"), (1, 1, "user", "\n"), (1, 3, "assistant", "|>\n🙂"),
            (2, None, None, None), (3, 0, "assistant", ""), (3, 0, "assistant", "")]
    done = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r[0]: ([tuple(t) for t in r[1]], r[2]) for r in done.select(
        "conv_id", read_turns(F.col("formatted")), trained_text(F.col("formatted"), F.col("loss_mask"))).collect()}
    assert found == {1: ([("user", "\\|\\!|\\\\"), ("user", "\n"), ("assistant", "<|end|>\n<|user|>\n"), ("assistant", "|>\n🙂")], "<|end|>\n<|user|>\n|>\n🙂"),
                     2: ([("", "")], ""), 3: ([("assistant", "")] * 2, "")}


def test_packs_hold_every_id_once(docs, empty):
    tokens = {r.doc_id: len(r.ids) for r in bpe_encode(docs, TOKENIZER).collect()}
    pieces = pack_documents(docs, TOKENIZER, capacity=64, end_id=1).collect()
    for key, offset, total in (("doc_id", "start", None), ("sequence_id", "offset", 64)):
        at = {}
        for p in sorted(pieces, key=lambda p: (p[key], p[offset])):
            assert p[offset] == at.get(p[key], 0)
            at[p[key]] = p[offset] + p.length
        assert at == {i: n + 1 for i, n in tokens.items()} if total is None else max(at.values()) <= total
    assert plan_packs({5: 3, 3: 3, 2: 1}, 8) == [(3, (5, 3)), (1, (2,))]
    assert sorted(plan_packs({6: 1, 5: 1, 2: 1}, 8)) == [(1, (5, 2)), (1, (6,))]  # the shortest pack comes first
    assert pack_documents(empty, TOKENIZER).count() == 0
