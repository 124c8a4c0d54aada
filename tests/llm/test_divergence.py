"""Source divergence against a plain statement of the same sums."""

import random
import re
from collections import Counter, defaultdict

import pytest

from clickstar.llm import divergence
from clickstar.llm.divergence import Transducer

SCHEMA = "text string, lang string, source string, doc_id long, place long, n string"


def plain(rows, least=3, top=200):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        docs[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    out = set()
    for lang in {g[0] for g in counts}:
        terms = sorted((t for t, n in docs[lang].items() if n >= least), key=str.encode)

        def shares(count):
            total = sum(count[t] for t in terms)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // (total + len(terms)) for t in terms}
        of = {s: shares(c) for (g, s), c in counts.items() if g == lang}
        usual = shares(sum((counts[lang, s] for s in of), Counter()))
        for s, p in of.items():
            pairs = sorted(((-sum((p[t] - q[t]) ** 2 // q[t] for t in terms), i.encode()) for i, q in of.items() if i != s))
            out |= {(lang, s, "pair", i.decode(), -v, r) for r, (v, i) in enumerate(pairs, 1)}
            marked = sorted((-((p[t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in terms
                            if counts[lang, s][t] and p[t] > usual[t])[:top]
            out |= {(lang, s, "term", t.decode(), -v, r) for r, (v, t) in enumerate(marked, 1)}
    return out


def test_transducer_gives_places_and_shares_endings():
    words = sorted({("".join(random.Random(i).choices("abc", k=i % 7)) + "ing").encode() for i in range(300)})
    machine = Transducer(words)
    assert [machine.place(w) for w in words] == list(range(len(words)))
    assert machine.place(b"in") == machine.place(b"ingx") == machine.place(b"zzz") == -1
    assert len(machine.arcs) < sum(map(len, words)) / 5
    assert Transducer([]).place(b"a") == -1


@pytest.mark.parametrize("range_terms, inputs", [(20_000, 8), (20_000, 1), (7, 8)])
def test_divergence_equals_plain_sums(spark, range_terms, inputs, monkeypatch):
    monkeypatch.setattr(divergence, "TALLY_BYTES", 300)
    monkeypatch.setattr(divergence, "LANE_INPUTS", inputs)
    rng = random.Random(3)
    words = ["the", "The", "a", "été", "ÉTÉ", "naïve", "straße", "b2b", "x", "zz", "don't", "日本", "end"]
    rows = [(" ".join(rng.choices(words, weights=range(1, 14), k=rng.randint(0, 12))), rng.choice(["en", "fr", None, ""]),
             rng.choice(["s1", "s2", "S3", None, "é"])) for _ in range(120)]
    rows += [(None, "en", "only null"), ("", "de", "s1"), ("rare words here", "de", "s2"), ("a" * 5000, "fr", "s1")] + rows[:5]
    docs = spark.createDataFrame([(*r, 1, 2, "clash") for r in rows], SCHEMA)
    got = divergence.source_divergence(docs, range_terms=range_terms).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain(rows)


def test_divergence_of_an_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
