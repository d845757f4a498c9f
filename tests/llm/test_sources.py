"""Tokenizer alignment, source divergence and source mixing against brute force, on small made-up rows with odd cases."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from vigilo.llm import alignment, divergence, mixing

# the names "source_size", "term", "count" and "key" clash with the operators' own
COLUMNS = "doc_id long, text string, lang string, source string, source_size string, term string, count long, key string, block int"


def made_up_rows(seed: int = 3) -> list[tuple]:
    """Several languages and sources, one source with most rows; null, blank, repeated, long and foreign texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 5))) for _ in range(150)]
    texts = [" ".join(rng.choice(words) + rng.choice(["", ",", ".\n", "!!", " "]) for _ in range(rng.randint(1, 80))) for _ in range(60)]
    texts += [None, "", " ", "\t\n", "  two  spaces ", "日本語のテキスト、改行\nなし", "a▁b", "<|endoftext|> <s> </s>", "naïve 🙂🙂", "x" * 5_000,
              " non breaking　space", "É é İ ı", texts[0], texts[0], " ".join(rng.choice(words) for _ in range(20_000)), "\x00 nul"]
    place = lambda: (rng.choice(["en", "en", "fr", None, ""]), rng.choice(["web"] * 6 + ["books", "é", "Z", None, ""]))
    return [(i, t, *place(), "x", None, i, None, 1) for i, t in enumerate(texts)] + [(999, None, "xx", "silent", None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def grouped_by_offsets(text, bytes_a, bytes_b, a, b):
    """Token groups found by walking along the bytes."""
    ends = lambda ids, of: [sum(len(of[i]) for i in ids[:n + 1]) for n in range(len(ids))]
    ends_a, ends_b = ends(a, bytes_a), ends(b, bytes_b)
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((a[i:k], b[j:m]))
        i, j = k, m
    return groups


def test_alignment_equals_a_walk_along_whole_texts(spark, docs, rows):
    files = alignment.default_vocabularies()
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    own = alignment.Aligner(files)
    expected, holders = {}, Counter()
    for doc_id, text, *_ in rows:
        if text and len(text) > 10_000:  # the walk is quadratic; the long text has its own test
            continue
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        spelled = [b"".join(own.bytes_a[i] for i in a), b"".join(own.bytes_b[i] for i in b)]
        if spelled != [(" " + (text or "")).encode()] * 2:
            a, b = [], []
        groups = grouped_by_offsets(text, own.bytes_a, own.bytes_b, a, b)
        links = Counter((i, j) for x, y in groups for i in x for j in y)
        holders.update(links.keys())
        expected[doc_id] = len(a), len(b), groups, links
    best = defaultdict(int)
    for (i, _), n in holders.items():
        best[i] = max(best[i], n)
    short = docs.where("text is null or length(text) <= 10000")
    found = {r["doc_id"]: r for r in alignment.measure_links(short, files).collect()}
    assert found.keys() == expected.keys()
    assert sum(r["n_a"] == 0 for r in found.values()) == 4  # two nulls, the empty text and the one with U+2581
    for doc_id, (n_a, n_b, groups, links) in expected.items():
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        assert tuple(found[doc_id])[1:] == (
            n_a, n_b, len(groups), links.total(), sum(n for (i, j), n in links.items() if holders[i, j] == best[i]),
            sum(n * holders[pair] for pair, n in links.items()), digest)


def test_a_long_text_is_aligned_whole(docs, rows):
    files = alignment.default_vocabularies()
    text = max((r[1] or "" for r in rows), key=len)
    own = alignment.Aligner(files)
    row = alignment.align_texts(docs.where("length(text) > 10000"), files).first()
    sides = [[[int(i) for i in side.split(",")] for side in group.split("|")] for group in row["groups"].split(";")]
    assert b"".join(own.bytes_a[i] for a, _ in sides for i in a) == b"".join(own.bytes_b[i] for _, b in sides for i in b) == b" " + text.encode()


def test_divergence_equals_counting_whole_texts(docs, rows):
    term, lower = re.compile(divergence.TERM), str.maketrans(divergence.UPPER, divergence.LOWER)
    holders, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = Counter(term.findall((text or "").translate(lower)))
        holders[lang or ""].update(found.keys())
        counts[lang or "", source or ""].update(found)
    expected = set()
    for lang in holders:
        kept = [t for t, n in holders[lang].items() if n >= 3]
        shares = lambda own: {t: 1 + 10**9 * (own[t] + 1) // (sum(own[k] for k in kept) + len(kept)) for t in kept}
        per = {s: shares(c) for (l, s), c in counts.items() if l == lang}
        whole = shares(sum((c for (l, _), c in counts.items() if l == lang), Counter()))
        gap = lambda p, q: (p - q) ** 2 // q
        for source, own in per.items():
            pairs = [(-sum(gap(own[t], q[t]) for t in kept), s.encode()) for s, q in per.items() if s != source]
            terms = [(-gap(own[t], whole[t]), t.encode()) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
            for part, ranked in ("pair", sorted(pairs)), ("term", sorted(terms)[:5]):
                expected |= {(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(ranked, 1)}
    assert {tuple(r) for r in divergence.compare_sources(docs, top_terms=5).collect()} == expected


def test_chunks_written_in_many_parts_give_the_same_terms(docs, monkeypatch):
    whole, rows = sorted(map(tuple, divergence.count_terms(docs, 3).collect())), divergence.count_chunks(docs, 3).count()
    monkeypatch.setattr(divergence, "HELD_CHUNKS", 20)
    assert divergence.count_chunks(docs, 3).count() > rows
    assert sorted(map(tuple, divergence.count_terms(docs, 3).collect())) == whole


def test_mix_meets_targets_found_by_repeated_sharing(docs, rows, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_RANGE", 3)
    word = re.compile(mixing.WORD)
    sizes = {r[0]: len(word.findall(r[1] or "")) for r in rows}
    per = defaultdict(int)
    for r in rows:
        per[r[3]] += sizes[r[0]]
    names = sorted(per, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, target, free = 1.5 * sum(per.values()), {}, set(names)
    while free:
        even = (total - sum(target.values())) / sum(weight[s] for s in free)
        full = {s for s in free if even * weight[s] > 2 * per[s]}
        target |= {s: 2 * per[s] for s in full} or {s: even * weight[s] for s in free}
        free = free - full if full else set()
    found = mixing.mix_sources(docs).collect()
    taken = defaultdict(int)
    for r in found:
        taken[r["source"]] += r["taken"]
        assert r["size"] == sizes[r["doc_id"]] and 0 <= r["taken"] <= 2 * r["size"] and r["source_size"] == per[r["source"]]
        assert r["target"] == pytest.approx(target[r["source"]])
    assert len(found) == len(rows) and all(abs(taken[s] - target[s]) <= 0.5 for s in names)
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_no_rows_give_no_rows(docs):
    none = docs.where("false")
    assert not alignment.measure_links(none, alignment.default_vocabularies()).collect()
    assert not divergence.compare_sources(none).collect()
    assert not mixing.mix_sources(none).collect()
