"""Phrase mining against plain counting, on small rows the tests build."""

import random
import re
from collections import Counter, defaultdict

from ledgerloom.llm.collocations import mine_collocations

SCHEMA = "lang string, text string, n long, words string, rank string"


def _counted(rows, least, longest=4, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in phrases.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        around[p[i:j]] = max(around[p[i:j]], a)
        kept = []
        for p, a in phrases.items():
            if 100 * around[p] < 80 * a:
                score, k = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(kept)[:top])]
    return sorted(result)


def _rows():
    rng = random.Random(5)
    words = ["the", "The", "of", "a", "new", "york", "city", "Ärger", "ärger", "x\x00y", " ", "日本", "été"] + [f"w{i}" for i in range(30)]
    signs = [" ", " ", " ", " ", " ", "\t", ", ", ".", "\n", "  ", "\x0b"]
    made = []
    for _ in range(300):
        text = "".join(rng.choice(words[:rng.choice([6, 12, 43])]) + rng.choice(signs) for _ in range(rng.choice([0, 1, 3, 30, 200])))
        made.append((rng.choice(["en", "en", "en", "fr", "", None, "und"]), text, 1, "x", "y"))
    return made + [("en", None, None, None, None), ("fr", " .,\n", 0, "", ""), ("en", "ha " * 5000, 0, "", ""), ("en", "new york city, " * 60, 0, "", "")]


def test_phrases_match_plain_counts(spark):
    rows = _rows()
    got = sorted(tuple(r) for r in mine_collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), least=8).collect())
    assert got == _counted(rows, 8) and len(got) > 100


def test_ties_at_the_end_of_a_list_go_by_phrase(spark):
    rows = [("en", f"b{i} c{i}. É{i} z{i}", 0, "", "") for i in range(40)] * 3
    got = sorted(tuple(r) for r in mine_collocations(spark.createDataFrame(rows, SCHEMA), least=3, top=50).collect())
    assert got == _counted(rows, 3, top=50) and len(got) == 50


def test_a_small_bit_table_changes_nothing(spark):
    rows = _rows()
    got = mine_collocations(spark.createDataFrame(rows, SCHEMA), least=8, filter_bits=15).collect()
    assert sorted(tuple(r) for r in got) == _counted(rows, 8)


def test_no_rows_and_no_frequent_phrases(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mine_collocations(spark.createDataFrame([("en", "a b c", 0, "", "")], SCHEMA)).count() == 0
