"""Each operator against a plain version, an exact round trip or known cases.

All texts, conversations and personal data here are made up for the tests.
"""

import hashlib
import random
import zlib
from types import SimpleNamespace

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from chirpflow.llm import (byte_bpe, chat_format, jaccard_join, license_scan, personal_data, quality_rules,
                           sequence_packing, shard_tree, toxicity, vector_links)
from chirpflow.session import new_run_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, node string"


def documents(spark, texts):
    """Rows with two extra columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}" if i % 4 else None, len(t or ""), "x", "y")
                                  for i, t in enumerate(texts)], DOCS)


def prose(rng, words):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


def test_tokens_match_tiktoken_and_decode_back(spark):
    path = byte_bpe.default_rank_file()
    with open(path, "rb") as f:
        ranks = byte_bpe.read_ranks(f.read())
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = ["", None, "a", "Don't   stop\n\n now ", "x" * 3000, "½² Ⅷ 一二三 🙂👩‍👩‍👧", "\x1c\x85 é_é", "aaaa" * 9,
             *["".join(rng.choice("ab cé'st\n1²_🙂") for _ in range(60)) for _ in range(300)]]
    tokens = byte_bpe.TokenColumns(spark, path)
    rows = (documents(spark, texts).withColumn("ids", tokens.encode(F.col("text")))
            .withColumn("back", tokens.decode(F.col("ids"))).orderBy("doc_id").collect())
    for text, row in zip(texts, rows, strict=True):
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == plain.encode_ordinary(text or "")
        assert bytes(row.back) == (text or "").encode()


def test_conversations_read_back_whatever_their_texts_hold(spark):
    tricky = [r"\### Assistant: </turn> ok", "<turn>", "<!turn>a<!!text>", "</turn", "<", "turn>", "", None, "a\n</turn>"]
    rows = [(c, t, "assistant" if t % 2 else "user", tricky[(c + t) % len(tricky)]) for c in range(9) for t in range(4)]
    turns = spark.createDataFrame([*rows, (None, None, None, None), rows[0]], "conv_id long, turn long, role string, text string")
    rendered = chat_format.render_conversations(turns)
    got = {r.conv_id: r for r in chat_format.read_conversations(rendered).collect()}
    assert set(got) == {None, *range(9)}
    for c in range(1, 9):
        own = [r for r in rows if r[0] == c]
        loss = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert got[c].n_turns == 4 and got[c].loss_chars == len(loss)
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r[2]}\n{r[3] or ''}\n" for r in own).encode()).hexdigest()
        assert got[c].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert got[0].n_turns == 5
    assert chat_format.read_conversations(chat_format.render_conversations(turns.limit(0))).count() == 0
    with pytest.raises(ValueError):
        chat_format.parse("<turn>user<text>a")


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 16))
    points = np.vstack([centres[i % 60] + rng.normal(size=16) * (0.1 if i % 3 else 0.6) for i in range(400)])
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(400, points[0].tolist()), (401, None), (402, [0.0] * 16),
                                                              (403, [float("nan")] * 16), (404, [1.0, None]), (405, [])]
    unit = np.vstack([points, points[:1]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    group = list(range(401))
    for _ in group:
        group = [min([group[i], *(group[j] for j in np.nonzero(near[i])[0])]) for i in range(401)]
    found = vector_links.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), shard_size=150)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()}
    want = {i: (int(near[i].sum()), group[i], group[i] == i) for i in range(401)} | {i: (0, i, True) for i in range(401, 406)}
    assert got == want


@pytest.mark.parametrize("links, wide_enough", [(600, 64), (40, 10 ** 9)])
def test_lost_links_are_noticed_where_links_are_rare(links, wide_enough):
    class LossyGraph:
        """Finds only links to even rows unless the beam is wide enough."""

        def __init__(self, vectors):
            self.vectors = vectors.astype(np.float32)

        def within(self, queries, least, beam):
            query, row = np.nonzero(queries @ self.vectors.T >= least)
            seen = (row % 2 == 0) | (beam >= wide_enough)
            return query[seen], row[seen]

    rng = np.random.default_rng(6)
    left, right = rng.normal(size=(2, 20_000, 48))
    right[:links] = left[:links]
    shards = []
    for points in (left, right):
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        graph = LossyGraph(points)
        beam = vector_links.audited_beam(graph, cosine=0.9, beam=32, recall=0.98)
        assert beam == (wide_enough if wide_enough < 1000 else 0)
        shards.append(SimpleNamespace(ids=np.arange(len(points)), vectors=points, graph=graph, beam=beam))
    table = vector_links._link_table(*shards, cosine=0.9, same=False)
    row, other = np.nonzero(np.unpackbits(table[:links], axis=1))
    assert row.tolist() == other.tolist() == list(range(links)) and not table[links:].any()


def test_personal_data_spans_and_masks(spark):
    texts = ["é🙂 x.y@mail.test or 10.2.3.4, 999.1.1.1", "card 4929-3483-8514-6306 call +1 (017) 555-7713.", None, "",
             "a@b.c_d@e.f.g", "9" * 20000, "nothing here", 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"']
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs, new_run_dir(spark, "spans")).collect()}
    assert got[0].spans == "email:3:16,ip:20:28"
    assert got[0].base_sha256 == hashlib.sha256(b"email:3:16,ip:20:28").hexdigest()
    assert (got[1].n_card, got[1].n_phone, got[4].n_email, got[5].spans, got[2].spans) == (1, 1, 2, "", "")
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    text = {r.doc_id: r.text for r in masked.collect()}
    assert text[0] == "é🙂 [EMAIL] or [IP], 999.1.1.1" and text[1] == "card [CARD] call [PHONE]."
    assert [text[i] for i in (2, 3, 6)] == [None, "", "nothing here"]
    assert personal_data.mask_personal_data(docs.limit(0)).count() == 0


def test_likely_candidates_are_taken_and_unlikely_ones_dropped(spark):
    # people, places and tokens are made up
    likely = {"person": "contact: Mary Smith", "address": "address: 12 Oak Street, 10115 Berlin", "secret": "TOKEN = \"" + "9233A8EC" * 5 + "\"",
              "local_phone": "phone (555) 555-0100"}
    unlikely = ["x Sr. Ab", "in_the_year_of_2021_there_were", "on 012.345 6789 x"]
    texts = [f"{text} and so on" for text in likely.values() for _ in range(20)] + [f"{text} and so on" for text in unlikely for _ in range(20)]
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(spark, texts), new_run_dir(spark, "spans")).collect()}
    assert [got[20 * i].split(":")[0] for i in range(len(likely))] == list(likely)
    assert got[20] == "address:9:36" and {got[i] for i in range(20 * len(likely), len(texts))} == {""}


def test_toxicity_sees_through_disguise(spark):
    rng = random.Random(5)
    bad = ["grumbold", "snarfle", "wretchling"]  # invented insults
    texts = [prose(rng, 40) + (f" {bad[i % 3]} " + prose(rng, 5) if i % 4 == 0 else "") for i in range(600)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    held = [i for i in range(600) if scores[i].held_out]
    assert held == [i for i in range(600) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert all(scores[i].predicted == (i % 4 == 0) for i in held)
    assert scores[600].score == scores[601].score == 0
    for disguised in ("you gr0mbold gr8 gruuuumbold", "s n a r f l e", "wr3tchl1ng"):
        assert model.score(disguised) >= toxicity.THRESHOLD
    assert toxicity.train(docs.limit(0), labels).score("anything") == 0


def test_quality_cascade_keeps_the_same_texts_in_any_order():
    rng = random.Random(2)
    texts = ["", "a b c", prose(rng, 80), "ab cd ef " * 40, " ".join(w + "###" for w in prose(rng, 80).split()),
             prose(rng, 80).upper(), "\n".join([prose(rng, 60)] + ["same line"] * 9), " \n ".join(["x y"] * 60)]
    rules = quality_rules.BASE_RULES + quality_rules.STYLE_RULES
    verdicts = [quality_rules.passes(t, quality_rules.by_gain(rules, [quality_rules.measured(r, texts) for r in rules])) for t in texts]
    assert verdicts == [quality_rules.passes(t, rules[::-1]) for t in texts]
    assert verdicts == [False, False, True, False, False, False, False, False]
    assert quality_rules.repeated_words("a b c a b c a") == 7
    assert quality_rules.duplicate_lines("a\n\nb\na\n a\n \n ") == 1


def _components(links, ids):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_jaccard_groups_match_all_pairs(spark, width, percent):
    rng = random.Random(width)
    texts = [None, "", " \n", "one two", "One  two", "one two three"]
    for size in (8, 30, 70, 130, 260):
        words = prose(rng, size).split()
        texts.append(" ".join(words))
        for _ in range(14):  # chains of edits, at and around the threshold
            words = [prose(rng, 1) if rng.random() < 0.012 else w for w in words][rng.randint(0, 1):]
            texts += [" ".join(words)] * rng.choice((1, 1, 2))
    sets = [set(jaccard_join.shingle_hashes(t or "", width).tolist()) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= percent * len(a | b)]
    want = _components(links, range(len(texts)))
    got = {r.doc_id: r for r in jaccard_join.jaccard_groups(documents(spark, texts), width, percent).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_near_texts_meet_about_once_whatever_the_number_of_their_keys(spark):
    rng = random.Random(8)
    held = {node: {k for k in range(100) if rng.random() < 0.7} | {100 + node // 2} for node in range(40)}
    rows = [(k, node, node // 4, 100, sorted(keys)[:jaccard_join.LOWEST_KEYS], *[0] * 8) for node, keys in held.items() for k in keys]
    folds = ", ".join(f"fold{i} long" for i in range(8))
    rest = spark.createDataFrame(rows, f"key long, node long, grp long, n_shingles long, lowest array<long>, {folds}")
    found = [tuple(r) for r in jaccard_join._meetings(rest, 85).collect()]
    assert set(found) == {(a, b) for a in held for b in held if a // 4 < b // 4}
    assert len(found) < 1.1 * len(set(found))


def test_keys_with_the_same_texts_count_once(spark):
    lists = {1: (5, 6), 2: (5, 6, 7), 3: (5, 6), 4: (8, 9), 5: (5, 6, 7), 6: (5, 7)}
    members = spark.createDataFrame([(k, n, nodes[0]) for k, nodes in lists.items() for n in nodes], "key long, node long, leader long")
    kept = jaccard_join._one_key_per_list(members).collect()
    assert sorted(map(tuple, kept)) == [(k, n, lists[k][0]) for k in (1, 2, 4, 6) for n in lists[k]]


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_very_long_texts_are_joined(spark, width, percent):
    words = [f"w{i}" for i in range(300_000)]
    bands = jaccard_join.SizeBands(percent)
    near = [*words[:150_000], "other", *words[150_001:]]
    a, b = (jaccard_join.slice_keys(jaccard_join.shingle_hashes(" ".join(w), width), bands) for w in (words, near))
    assert max(slices for _, slices, _ in bands.spaces(300_000)) >= 2 ** 16
    assert len(np.intersect1d(a, b)) > 0.99 * len(a)
    texts = [" ".join(words), "one two three", " ".join(near), " ".join(words[::-1])]
    got = {r.doc_id: r.component_id for r in jaccard_join.jaccard_groups(documents(spark, texts), width, percent).collect()}
    assert got == {0: 0, 1: 1, 2: 0, 3: 3}


def test_packing_is_tight_and_free_of_conflicts(spark):
    assert sequence_packing.best_fit([(6, 0, 0), (5, 1, 1), (4, 0, 2), (4, 2, 1), (1, -1, -1)], 10) == [0, 1, 1, 0, 1]
    texts = [None, "", "é" * 130, *["copy"] * 5, *["x" * n for n in range(1, 100, 7)]]
    rows = sequence_packing.pack_sequences(documents(spark, texts), capacity=100).collect()
    size = {i: len((t or "").encode()) for i, t in enumerate(texts)}
    assert {i: sum(r.piece_size for r in rows if r.doc_id == i) for i in size} == size
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: (r.sequence_start, r.piece_size))
        assert sum(r.piece_size for r in own) == own[0].sequence_size <= 100
        sources = [r.doc_id % 3 for r in own if r.doc_id % 4]
        assert len(set(sources)) == len(sources)
        assert sum(texts[r.doc_id] == "copy" for r in own) <= 1


def test_license_statements(spark):
    texts = [None, "", "Released UNDER the MIT License, under the mit license", "Apache License (Version 2.0)",
             "This work is licensed under the GNU General Public License", "the license of the general public is under work",
             "cc-by-nc " + "word " * 200 + "CC BY NC"]
    got = {r.doc_id: r for r in license_scan.license_labels(documents(spark, texts)).collect()}
    assert [got[i].labels for i in range(7)] == ["", "", "mit", "apache-2", "gpl-3", "", "cc-by-nc"]
    assert (got[2].n_base, got[2].first_word, got[2].last_word, got[4].base_labels) == (2, 1, 5, "")
    assert (got[6].n_words, got[6].first_word, got[6].last_word) == (206, 0, 203)
    assert got[0].first_word is None and got[5].score == 0


def test_license_statement_is_found_wherever_it_stands():
    notice = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
              "Public License as published by the Free Software Foundation, either version 3 of the License, or later")
    index = license_scan.TemplateIndex({})
    found = [index.scan("word " * n + notice + " word" * 40) for n in range(50)]
    assert {row[5] for row in found} == {"gpl-3"} and len({row[6] for row in found}) == 1
    # every block by itself, in texts that mix template words with others
    rng = random.Random(4)
    pool = " ".join(license_scan.TEMPLATES).split() + ["word"] * 60
    matched = 0
    for _ in range(300):
        notice = rng.choice([*license_scan.TEMPLATES]).split()
        words = rng.choices(pool, k=rng.randint(0, 60)) + [w for w in notice if rng.random() < 0.9] + rng.choices(pool, k=rng.randint(1, 60))
        words = [w.encode() for w in words]
        phrases = {label for phrase, label in license_scan.PHRASES.items() if phrase in b" ".join(words).decode()}
        blocks = {size: [set(words[i:i + size]) for i in range(len(words))] for size in {t.block for t in index.templates}}
        expected = {t.label for t in index.templates
                    if any(len(t.tokens & block) >= t.needed and t.required <= block for block in blocks[t.block])}
        assert index.scan(b" ".join(words).decode())[5] == ",".join(sorted(phrases | expected))
        matched += len(expected)
    assert matched > 100


def test_notices_of_related_licenses_are_told_apart():
    index = license_scan.TemplateIndex({})
    labels = {label: index.scan("word " * 90 + text.upper() + " word" * 90)[5] for text, (label, _) in license_scan.TEMPLATES.items()}
    assert {label for label, found in labels.items() if found != label} == {"lgpl-3", "lgpl-2.1", "agpl-3"}
    assert (labels["lgpl-3"], labels["lgpl-2.1"], labels["agpl-3"]) == ("gpl-3,lgpl-3", "gpl-2,lgpl-2.1", "agpl-3,gpl-3")


def test_new_shard_takes_rows_only_into_itself(spark):
    tree = shard_tree.even_tree(2, 2, 2)
    docs = documents(spark, ["é", None, *[f"t{i}" for i in range(3000)], "same"]).unionByName(documents(spark, ["é"] * 20))
    rows = shard_tree.assign_shards(docs, tree, shard_tree.with_new_shard(tree, 8)).collect()
    moved = [r for r in rows if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {8} and 200 < len(moved) < 500
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 250 < len(slots) < 550
    first = next(r for r in rows if r.doc_id == 2)
    assert (first.size, first.text_crc32) == (8 + 2, zlib.crc32(b"t0"))


def test_pipeline_keeps_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "toxicity"
    packed = corpus_pipeline.run(spark, small_dir)
    assert 0.5 * docs.count() < packed.select("doc_id").distinct().count() < docs.count()
