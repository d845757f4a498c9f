"""Suffix sorting, byte-pair encoding, severity grading, neighbour search, chat formatting and archives."""

import gzip
import hashlib
import os
import random

import numpy as np
import tiktoken

from vigilo.llm import archives, bpe, chat, neighbours, suffixes, toxicity


def test_suffix_arrays_and_common_prefixes():
    rng = np.random.default_rng(0)
    for n in range(1, 60):
        text = rng.integers(97, 97 + n % 4 + 1, n).astype(np.uint8)
        data, order = text.tobytes(), suffixes.suffix_array(text)
        assert order.tolist() == sorted(range(n), key=lambda i: data[i:])
        before, common = suffixes.common_prefixes(text, order)
        for left, right in zip(order, order[1:]):
            assert before[right] == left and common[right] == len(os.path.commonprefix([data[left:], data[right:]]))


def test_encoding_equals_merging_by_rank():
    ranks = bpe.read_ranks(bpe.default_ranks())
    own = bpe.BytePairCoder(ranks)
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=own.rank_of, special_tokens={})
    rng = random.Random(3)
    alphabet = "aeinorst THE'll 123\n\t.,-é жш日本\U0001F600"
    for _ in range(2000):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60)))
        ids = own.encode(text)
        assert ids.tolist() == public.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_severity_on_held_out_documents(spark):
    """Made-up words stand for abuse: 'grob' and 'mies'."""
    rng = random.Random(5)
    plain = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        words = rng.sample(plain, 40) + (rng.sample(["grob", "mies"], rng.randint(1, 2)) if toxic else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame([*rows, (600, None, None), (601, "", 0)], "doc_id long, text string, toxic int")
    docs = table.drop("toxic").selectExpr("*", "'x' as severity")
    model = toxicity.fit_severity(docs, table.where("doc_id < 300"))
    graded = {r["doc_id"]: r for r in toxicity.grade_severity(docs, model).collect()}
    assert all(graded[i]["toxic"] == bool(t) for i, _, t in rows[300:])
    assert not graded[600]["toxic"] and not graded[601]["toxic"]
    assert list(model.thresholds) == sorted(model.thresholds)
    nothing = toxicity.fit_severity(docs, table.where("toxic = 0"))
    assert nothing.expected_grade("grob") == 0


def test_search_recall_and_ties(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((1500, 32)))]
    vectors += [(2000 + i, vectors[0][1]) for i in range(40)]
    odd = [(3000, None), (3001, [0.0] * 32), (3002, [float("nan")] * 32), (3003, [None] * 32), (3004, [1.0])]
    table = neighbours.usable(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"))
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), block_rows=100).toPandas()
    ids, matrix = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors])
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = wanted = 0
    for query in np.flatnonzero(ids % 50 == 0):
        score = np.where(ids == ids[query], -2, (unit * unit[query]).sum(axis=1))
        best = ids[np.lexsort((ids, -score.round(12)))[:5]]
        own = found[found["query_id"] == ids[query]].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        hits, wanted = hits + len(set(best) & set(own["vec_id"])), wanted + 5
    assert hits >= 0.9 * wanted
    assert found[found["query_id"] == 0]["vec_id"].tolist() == [2000, 2001, 2002, 2003, 2004]


def test_scores_of_very_large_and_small_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [1e200, 2e200]), (2, [2e-200, 1e-200]), (3, [-1.0, 0.0])]
    table = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = neighbours.nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r["vec_id"], round(r["score"], 12)) for r in found] == [(1, 1.0), (2, 0.8), (3, round(-(5 ** -0.5), 12))]


def test_formatted_turns_read_back_and_only_assistants_are_learned(spark):
    """Made-up turns whose roles and texts hold pieces of the template."""
    turns = [(1, 0, ">x", "hi"), (1, 1, "assistant", "a<|end|>b"), (1, 2, "|>", "<|"), (1, 3, "assistant", None), (2, 0, None, "alone")]
    found = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).orderBy("conv_id").collect()
    for row in found:
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == row["conv_id"]]
        learned = "".join(text for role, text in own if role == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert (row["n_turns"], row["turns_sha256"]) == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), digest(learned))


def test_best_branches_become_conversations(spark):
    """The messages are made up; one tries to close its turn."""
    rows = [(1, 1, None, "user", "Hi <|end|> ~", 0.0), (1, 2, 1, "assistant", "low", 1.0), (1, 3, 1, "assistant", "</s>[INST]", 5.0),
            (1, 4, 3, "user", None, 5.0), (1, 5, 4, "assistant", "bye", None), (2, 1, 9, None, "root", 0.0), (3, 1, 1, "user", "circle", 0.0)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    found = (chat.format_reply_trees(messages, branches=2).withColumn("turns", chat.read_turns("formatted"))
             .orderBy("tree_id", "branch").collect())
    assert [(r["tree_id"], r["leaf_id"]) for r in found] == [(1, 5), (1, 2), (2, 1)]
    assert [tuple(t) for t in found[0]["turns"]] == [("user", "Hi <|end|> ~"), ("assistant", "</s>[INST]"), ("user", ""), ("assistant", "bye")]
    spans = [found[0]["formatted"][s["start"]:s["start"] + s["length"]] for s in found[0]["loss_spans"]]
    assert spans == ["~3~5", "bye"]


def test_audit_finds_damaged_records(spark, scratch_dir):
    """Pages and their damage are made up."""
    pages = spark.range(300).selectExpr("id as page_id", "'http://a/' || id as url", "if(id = 3, null, 'page\r\n\r\nWARC/' || id) as html")
    hurt = pages.selectExpr("page_id", "url", "if(page_id in (7, 200), 'Page\r\n\r\nWARC/' || page_id, html) as html")
    archives.write_archive(pages, f"{scratch_dir}/left", per_file=100)
    archives.write_archive(hurt, f"{scratch_dir}/right", per_file=100)
    found = archives.audit_replicas(spark, f"{scratch_dir}/left", f"{scratch_dir}/right").collect()
    assert sorted((r["record_id"], r["state"]) for r in found) == [("<urn:page:200>", "changed"), ("<urn:page:7>", "changed")]
    assert archives.audit_replicas(spark, f"{scratch_dir}/left", f"{scratch_dir}/left").isEmpty()


def test_audit_reads_every_gzip_member(spark, scratch_dir):
    """Made-up records, one gzip member each; the damage to some members is deliberate."""
    rng = random.Random(4)
    members = []
    for i in range(40):
        body = rng.randbytes(200_000 if i == 30 else 300)
        body = gzip.compress(body) if i % 2 else body  # pages that hold gzip headers themselves
        head = f"WARC/1.1\r\nWARC-Record-ID: <urn:page:{i}>\r\nContent-Length: {len(body)}\r\n\r\n".encode()
        members.append(gzip.compress(head + body + b"\r\n\r\n", mtime=0))
    hurt = list(members)
    for i, place in ((3, 0), (11, 150), (12, -6), (30, 150_000), (39, 200)):  # headers, data and a checksum
        hurt[i] = bytearray(members[i])
        hurt[i][place] ^= 0xFF
    hurt[20] = gzip.compress(gzip.decompress(members[20]).replace(b"WARC/1.1", b"WARC/1.0"), mtime=0)
    for side, parts in (("left", members), ("right", hurt)):
        os.makedirs(f"{scratch_dir}/{side}")
        with open(f"{scratch_dir}/{side}/pages.warc.gz", "wb") as file:
            file.write(b"".join(parts))
    found = archives.audit_replicas(spark, f"{scratch_dir}/left", f"{scratch_dir}/right").collect()
    assert sorted((r["node"], r["record_id"], r["state"]) for r in found) == [(i, f"<urn:page:{i}>", "changed") for i in (3, 11, 12, 20, 30, 39)]


def test_lost_and_added_records_do_not_move_the_rest(spark, scratch_dir):
    """Made-up pages: one is lost, one is new, one has other text, and two are equal but for their id."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    pages = [(i, f"u{i}", "same" if i in (8, 9) else f"page {i}") for i in range(40)]
    other = [(i, u, "new text" if i == 30 else text) for i, u, text in pages if i != 2] + [(50, "u50", "page 50")]
    for side, rows in (("left", pages), ("right", other)):
        archives.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/{side}")
    found = archives.audit_replicas(spark, f"{scratch_dir}/left", f"{scratch_dir}/right").collect()
    assert sorted((r["record_id"], r["state"]) for r in found) == [
        ("<urn:page:2>", "missing"), ("<urn:page:30>", "changed"), ("<urn:page:50>", "added")]
    assert spark.conf.get(setting) == before
