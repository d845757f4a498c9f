"""Operators over documents against brute force, on small made-up rows with odd cases."""

import hashlib
import random
import re

import numpy as np
import pytest

from vigilo.llm import decontamination, near_duplicates, repeats, sharding, suffixes

COLUMNS = "doc_id long, text string, lang string, row long, shard string"  # two names clash with the operators' own


def made_up_texts(seed: int = 7) -> dict[int, str | None]:
    """Copies, near copies, shared passages, repetition, other scripts, blank, null and long texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeoé") for _ in range(rng.randint(2, 6))) for _ in range(400)]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, base, texts = some(60), some(120), []
    for i in range(12):
        near = list(base)
        near[rng.randrange(120)] = "changed"
        texts += [" ".join(near), " ".join(some(30) + passage + some(10 * i)), "\n".join(some(40))]
    texts += [texts[0]] * 5 + [None, "", "  \t ", "one", "One", "a b c", "ab " * 300, "日本語 " * 90, " ".join(some(20_000)), texts[1].upper()]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, i % 3, None) for i, t in texts.items()], COLUMNS)


@pytest.mark.parametrize("total", [1, 2, 3, 10, 97])
def test_shuffle_is_a_permutation_with_even_shards(spark, total):
    rows = spark.range(total).selectExpr("id div 2 as id", "'x' as shard")
    placed = sharding.shuffle_into_shards(rows, 4).collect()
    assert sorted(r["row_number"] for r in placed) == list(range(total))
    slots = {s: sorted(r["slot"] for r in placed if r["shard"] == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_repeated_passages_go_but_the_first(docs, texts):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for s in range(len(words) - 19):
            window = tuple(words[s:s + 20])
            if window in seen:
                gone[s:s + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    found = repeats.remove_repeats(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], (r["text"] or "").encode().split()) for r in found} == expected


@pytest.mark.parametrize("params", [suffixes.DEFAULT, suffixes.SubstringParams(widths=(169,), shard=1), suffixes.SubstringParams(widths=(50, 9, 1))])
def test_all_copies_of_repeated_strings_go(docs, texts, params):
    places = {}
    for i, text in texts.items():
        data = (text or "").encode()
        for s in range(len(data) - 199):
            places.setdefault(data[s:s + 200], []).append((i, s))
    gone = {i: bytearray(len((t or "").encode())) for i, t in texts.items()}
    for where in places.values():
        for i, s in where if len(where) > 1 else []:
            gone[i][s:s + 200] = b"\1" * 200
    found = {r["doc_id"]: r for r in suffixes.remove_repeated_strings(docs, params).collect()}
    for i, text in texts.items():
        data = (text or "").encode()
        assert bytes(found[i]["kept"]) == bytes(b for b, g in zip(data, gone[i]) if not g)
        assert found[i]["n_spans"] == len(re.findall(b"\1+", bytes(gone[i])))


def test_common_short_lines_do_not_fill_a_shard(spark, monkeypatch):
    """A made-up line of 150 bytes stands in 400 texts, each time between other words but for two pairs."""
    rng = random.Random(2)
    word = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    line, rows = word(150), []
    for i in range(400):
        pair = i in (100, 200)
        rows.append((i, word(299) + "xy"[pair] + line + (rows[-1][1][450:] if pair else word(300))))
    params, sort = suffixes.SubstringParams(shard=20_000, sketch=suffixes.SketchSize(cell_bits=20)), suffixes.repeated_starts

    def bounded(pieces, length):
        assert sum(map(len, pieces)) <= 2 * 20_000
        return sort(pieces, length)

    monkeypatch.setattr(suffixes, "repeated_starts", bounded)
    found = suffixes.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string"), params).collect()
    assert {r["doc_id"]: r["n_removed"] for r in found if r["n_removed"]} == dict.fromkeys((99, 100, 199, 200), 450)


def test_groups_are_components_of_similar_sets(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[s:s + 5]) for s in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if g == high else g for i, g in label.items()}
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), label[i]) for i in sets}


def test_few_pairs_at_the_border_are_given_up():
    params, rng = near_duplicates.DEFAULT, np.random.default_rng(0)
    left = np.zeros((50_000, params.hashes), dtype=np.uint32)
    right = (rng.random(left.shape) >= params.percent / 100).astype(np.uint32)
    assert len(near_duplicates.similar(left, right, params)) >= (1 - params.miss) * len(left)


def test_large_buckets_are_compared_in_blocks(docs):
    small = near_duplicates.NearDuplicateParams(block=3)
    whole = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted(near_duplicates.near_duplicate_groups(docs, small).collect()) == sorted(whole)


def test_benchmark_windows_are_found(spark, docs, texts):
    long_text = next(t for t in texts.values() if t and len(t.split()) > 150)
    items = {1: " ".join(long_text.split()[5:45]), 2: "One", 3: None, 4: "!!", 12: "not in there at all"}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = {}
    for i, text in texts.items():
        words, hit, held = split(text), set(), set()
        for item, passage in items.items():
            own = split(passage)
            for s in range(max(1, len(own) - 12) if own else 0):
                window = own[s:s + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        held.add(str(item))
        expected[i] = (len(words), len(hit), sorted(held), bool(hit) and 20 * len(hit) >= len(words))
    found = decontamination.find_contamination(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"], r["contaminated"]) for r in found} == expected
    assert any(e[3] for e in expected.values())


def test_proximity_matches_allow_words_in_between(spark):
    docs = spark.createDataFrame([(1, "zero alpha one two beta three"), (2, "alpha beta")], "doc_id long, text string")
    item = spark.createDataFrame([(9, "alpha beta")], "item_id long, text string")
    rare = decontamination._rare_item_words(item, docs, 13, 2)
    postings = decontamination.index_words(docs, rare)
    near = {r["doc_id"] for r in decontamination.match_items(postings, rare, slop=2).collect()}
    exact = {r["doc_id"] for r in decontamination.match_items(postings, rare).where("exact").collect()}
    assert (near, exact) == ({1, 2}, {2})


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert sharding.shuffle_into_shards(none, 3).isEmpty()
    assert repeats.remove_repeats(none).isEmpty()
    assert suffixes.remove_repeated_strings(none).isEmpty()
    assert near_duplicates.near_duplicate_groups(none).isEmpty()


def test_pipeline_stages_keep_the_columns(spark, docs):
    for stage in (near_duplicates.drop_near_duplicates, repeats.strip_repeats):
        kept = stage(spark, docs, "")
        assert kept.dtypes == docs.dtypes
        assert 0 < kept.count() <= docs.count()


def test_repeated_rows_stay_as_many_as_they_are(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text, "a")] * 3 + [(7, "start " + text, "b"), (8, None, None)]
    kept = repeats.strip_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string, starts string"), "").collect()
    assert sorted((r["doc_id"], (r["text"] or "").strip(), r["starts"]) for r in kept if r["doc_id"] < 8) == [(5, text, "a")] * 3 + [(7, "start", "b")]
    assert len(kept) == 5


def test_digests_are_hex_of_the_kept_words(spark, scratch_dir):
    spark.createDataFrame([(1, " a\n b "), (2, None)], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    rows = {r["doc_id"]: r["kept_sha256"] for r in repeats.clean_documents(spark, scratch_dir).collect()}
    assert rows == {1: hashlib.sha256(b"a b").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}
