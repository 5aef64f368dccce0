"""Corpus operators on small made-up documents, odd rows included."""

import random
import re
import textwrap
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pingframe.llm import similar
from pingframe.llm.decontaminate import AGREEING, MASKS, WINDOW, drop_contaminated, find_overlaps, seeds
from pingframe.llm.findings import labelled_findings
from pingframe.llm.fingerprints import fingerprint, likeness
from pingframe.llm.licenses import NOTICES, find_licenses
from pingframe.llm.mixing import mix_documents, mixed_word_counts, source_targets
from pingframe.llm.quality import document_quality, score_quality
from pingframe.llm.secrets import MASK, find_secrets, remove_secrets
from pingframe.llm.similar import group_near_duplicates, keep_one_per_group

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string"


def prose(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(count)]


def table(spark, texts, keys=None):
    """Documents with odd columns, whose names clash with the operators' own."""
    return spark.createDataFrame(
        [(k, t, None, None if i % 3 == 0 else f"s{i % 3}", None if t is None else len(t), "x", None)
         for i, (k, t) in enumerate(zip(keys or range(len(texts)), texts))], SCHEMA)


def brute_force_groups(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= 75 * len(one | other):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_similarity_join_equals_brute_force(spark):
    base = prose(1, 120)
    texts = [" ".join(base), " ".join(base).upper(), None, "", "  \n", "one two", "ONE\ttwo", "one two three",
             " ".join(prose(2, 9_000))]
    for seed in range(30):
        draw, words = random.Random(seed), list(base)
        for at in draw.sample(range(120), seed % 7):
            words[at] = "changed"
        texts.append(" ".join(words))
    groups = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(table(spark, texts)).collect()}
    assert groups == brute_force_groups(texts)
    kept = {r.doc_id for r in keep_one_per_group(table(spark, texts)).collect()}
    assert kept == {k for k, (_, component) in groups.items() if k == component}


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 4)
    words = prose(21, 600)
    # Two chains in which only near neighbours resemble each other, and near copies of one text.
    texts = [" ".join(words[i:i + 150]) for i in [*range(0, 200, 10), *range(280, 420, 10)]]
    for seed in range(12):
        copy = prose(22, 100)
        copy[seed * 7 % 100] = "changed"
        texts.append(" ".join(copy))
    expected = brute_force_groups(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(table(spark, texts)).collect()} == expected
    assert len({component for _, component in expected.values()}) == 3


def test_texts_stay_in_place_however_many_documents_there_are(spark, monkeypatch):
    plans, count = [], similar._shared_shingles

    def noted(docs, total):
        plans.append(docs._jdf.queryExecution().executedPlan().toString())
        return count(docs, total)

    # As if every lookup were too large to go to all tasks.
    monkeypatch.setattr(similar, "lookup", lambda df: df.checkpoint())
    monkeypatch.setattr(similar, "_shared_shingles", noted)
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        texts = [" ".join(prose(seed % 4, 40 + seed % 3)) for seed in range(12)] * 2
        groups = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(table(spark, texts)).collect()}
    finally:
        spark.conf.set(setting, before)
    assert groups == brute_force_groups(texts)
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


def test_packed_shingles_take_room_by_their_number_only():
    draw = np.random.default_rng(3)
    keys = [int(k) for k in draw.permutation(400)]
    sets = [np.unique(draw.integers(0, 1 << 63, 50, dtype=np.uint64) * np.uint64(2)) for _ in keys]
    few, many = (similar.pack_shingles(keys, sets, bits, sets[0][:1]) for bits in (4, 16))
    assert many.num_rows > 10_000
    assert many.nbytes < 3 * few.nbytes


def test_every_position_is_hashed_in_code_short_enough_to_compile(spark, capsys):
    """The JVM leaves methods of over 8,000 bytes uncompiled."""
    words = prose(31, 40)
    texts = [(1, words), (1, words), (2, words[3:12]), (None, words[:21]), (3, words[:8]), (4, []), (5, None)]
    docs = spark.createDataFrame(texts, "key long, tokens array<string>")
    found = seeds(docs, "key", "tokens", "place", "seed", dict(enumerate(MASKS)))
    hashed = docs.select("key", F.posexplode("tokens").alias("place", "word"), "tokens")
    expected = [hashed.filter(F.col("place") + mask[-1] < F.size("tokens")).select(
        "key", "place", F.xxhash64(F.lit(k), *[F.xxhash64(F.get("tokens", F.col("place") + offset)) for offset in mask]).alias("seed"))
        for k, mask in enumerate(MASKS)]
    expected = expected[0].unionByName(expected[1]).unionByName(expected[2])
    rows = found.filter(F.col("seed").isNotNull())
    assert rows.count() == expected.count() > 0
    assert rows.exceptAll(expected).count() == 0
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8_000


def test_benchmark_passages_are_found_despite_substitutions(spark):
    item = prose(3, 30)
    altered = list(item)
    altered[6] = altered[17] = "other"
    texts = [" ".join(prose(4, 50) + item + prose(5, 50)), " ".join(prose(6, 9) + altered).upper() + "!",
             " ".join(prose(7, 400)), None, "", " ".join(item[:8])]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    docs = table(spark, texts)
    found = {(r.doc_id, r.item_id, r.first_word, r.agreeing_words) for r in find_overlaps(docs, benchmark).collect()}
    assert found == {(0, 1, 50, 30), (1, 1, 9, 28)}
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 4, 5}


def test_some_mask_survives_any_allowed_substitutions():
    placed = [{start + offset for offset in mask} for mask in MASKS for start in range(WINDOW - mask[-1])]
    for changed in combinations(range(WINDOW), WINDOW - AGREEING):
        assert any(picked.isdisjoint(changed) for picked in placed), changed


def test_passages_with_every_fourth_word_replaced_are_found(spark):
    item = prose(12, 40)
    altered = ["other" if i % 4 == 3 else word for i, word in enumerate(item)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = find_overlaps(table(spark, [" ".join(altered)]), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.agreeing_words) for r in found] == [(0, 1, 30)]


def test_short_items_are_found_whole(spark):
    texts = ["Well: who wrote Hamlet?", "who wrote Macbeth", "Hamlet", "so why", " ".join(prose(13, 21)) + " who wrote hamlet",
             " ".join(prose(14, 12)), " ".join(prose(14, 11)), None]
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "Why?"), (3, texts[5]), (4, ""), (5, texts[4])],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.agreeing_words) for r in find_overlaps(table(spark, texts), benchmark).collect()}
    assert found == {(0, 1, 1, 3), (3, 2, 1, 1), (4, 1, 21, 3), (4, 5, 0, 24), (5, 3, 0, 12)}


def test_secrets_are_masked_and_numbers_left_alone(spark):
    # The credentials and card-like numbers are made up for the test.
    secret = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    texts = [f'see token = "{secret}" here' if i % 2 else f"order {4000123412341234 + i} was paid" for i in range(40)]
    docs = table(spark, texts + [None, "", f"{secret} alone"])
    found = {(r.doc_id, r.value) for r in find_secrets(docs).collect()}
    assert {k for k, _ in found} >= set(range(1, 40, 2)) and not {k for k, _ in found} & set(range(0, 40, 2))
    clean = {r.doc_id: r for r in remove_secrets(docs, length="n_chars").collect()}
    assert len(clean) == 43 and clean[1].text == f'see token = "{MASK}" here' and clean[1].n_chars == len(clean[1].text)
    assert clean[0].text == texts[0] and clean[40].text is None


def test_every_part_of_a_token_and_every_key_of_a_list_is_masked(spark):
    # All credentials are made up for the test.
    parts = ["eyJhbGciOiJIUzI1NiJ9", "eyJzdWIiOiIxMjM0NTY3ODkwIn0" * 3, "SflKxwRJSMeKKF2QT4fwpMeJf36POk6y"]
    keys = [f"{i}f86d081884c7d659a2feaa0c55ad015a3bf4f1b" for i in range(4)]
    listed = ", ".join(f'"{k}"' for k in keys)
    texts = [f'token = "{".".join(parts)}"', f"api_keys: [{listed}]", f"seen {keys[0]} and {keys[1]} today",
             *[f"order {4000123412341234 + i} was paid" for i in range(20)]]
    docs = table(spark, texts)
    found = {(r.doc_id, r.value) for r in find_secrets(docs).collect()}
    assert found == {(0, ".".join(parts)), *((1, k) for k in keys)}
    clean = {r.doc_id: r.text for r in remove_secrets(docs).collect()}
    assert clean[0] == f'token = "{MASK}"' and clean[1] == "api_keys: [" + ", ".join([f'"{MASK}"'] * 4) + "]"
    assert all(clean[i] == texts[i] for i in range(2, len(texts)))


def test_assigned_passwords_of_any_form_are_masked(spark):
    # All credentials are made up for the test.
    secret = {'password = "Tr0ub4dor&3"': "Tr0ub4dor&3", 'secret_key = "QwErTyUiOpAsDfGhJkLz"': "QwErTyUiOpAsDfGhJkLz",
              "DB_PASSWORD=hunter": "hunter", "pwd: 'a b\\'c'": "a b\\'c", 'my-api2-project-secret_key: "e"': "e",
              "password: x9$,;!z": "x9$,;!z", 'password: str = "s3 cret"': "s3 cret", "Authorization: Bearer ab.C1": "ab.C1",
              '{"user": "bob", "password": "long' + "x" * 20_000 + '"}': "long" + "x" * 20_000}
    harmless = ["The secret: patience and time.", "token = get_token(user)", "author: Jane4 Doe", "max_tokens = 512", "password = None",
                *[f"order {4000123412341234 + i} was paid" for i in range(20)]]
    docs = table(spark, [*secret, *harmless])
    assert {(r.doc_id, r.value) for r in find_secrets(docs).collect()} == set(enumerate(secret.values()))
    clean = {r.doc_id: r.text for r in remove_secrets(docs).collect()}
    for i, (text, value) in enumerate(secret.items()):
        start = text.rindex(value)
        assert clean[i] == text[:start] + MASK + text[start + len(value):]
    assert [clean[len(secret) + i] for i in range(len(harmless))] == harmless


def test_the_forest_decides_by_labelled_findings(spark):
    words = ["river", "castle", "garden", "winter", "letter", "market"]
    docs = table(spark, [" ".join(words)] * 3)
    held_back = spark.createDataFrame(labelled_findings(words, 600, 99), "path string, before string, value string, after string, is_secret int")
    texts = held_back.select(F.monotonically_increasing_id().alias("doc_id"), F.concat("before", "value", "after").alias("text"),
                             F.col("path").alias("source"), "value", "is_secret").checkpoint()
    found = find_secrets(texts.select("doc_id", "text", "source").unionByName(docs.select((F.col("doc_id") - 9).alias("doc_id"), "text", "source")))
    reported = {(r.doc_id, r.value) for r in found.collect()}
    judged = [((r.doc_id, r.value) in reported) == bool(r.is_secret) for r in texts.collect()]
    assert sum(judged) / len(judged) > 0.95
    # Made up: the same value is a placeholder or not, whatever the labels say.
    text = table(spark, ['password = "river-castle-garden-winter"', 'password = "Zq8&xv2P"'])
    for wanted in (0, 1):
        labels = spark.createDataFrame([(None, 'token = "', word, '"', int(("-" not in word) or wanted)) for word in
                                        ["a-b-c-d-e-f-g-h", "w-x-y-z-w-x-y-z-w-x", "Kp3!", "Qx7$Lm2"]] * 20 + [(None, "seen ", "1" * 16, "", 0)] * 20,
                                       "path string, before string, value string, after string, is_secret int")
        assert {r.doc_id for r in find_secrets(text, labels).collect()} == ({0, 1} if wanted else {1})


def test_licence_notices_are_named(spark):
    ordinary = "\n".join(" ".join(prose(i, 12)) for i in range(30))
    texts = [ordinary + "\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.\n" + ordinary,
             ordinary, None, "", "My driving license is blue and I like it very much."]
    found = {(r.doc_id, r.paragraph, r.license) for r in find_licenses(table(spark, texts)).collect()}
    assert found == {(0, 30, "MIT"), (1, 0, "Apache")}


def test_wrapped_notices_are_named(spark):
    notices = {"MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                      "documentation files (the \"Software\"), to deal in the Software without restriction",
               "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                      "that the following conditions are met:",
               "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                      "Public License as published by the Free Software Foundation, either version 3 of the License",
               "MPL": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                      "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."}
    cases = [(family, mark, width) for family in notices
             for mark, width in (("", 72), (" * ", 60), ("# ", 78), *(("", width) for width in (24, 31, 47, 90, 105, 110, 120, 130)))]
    texts = ["\n".join(["first line", "", *[mark + line for line in textwrap.wrap(notices[family], width)], "", *prose(15, 9)])
             for family, mark, width in cases]
    found = [(r.doc_id, r.license) for r in find_licenses(table(spark, texts)).collect()]
    assert sorted(found) == [(i, family) for i, (family, _, _) in enumerate(cases)]


def test_other_licences_are_not_given_a_family(spark):
    other = ["Released under the ISC License", "Released under the Foo License.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
             "Public License as published by the Free Software Foundation, either version 3",
             "This project is licensed under the terms of the Ruby license.", "Licensed under the Educational Community License, Version 2.0"]
    texts = other + [notice for _, notice in NOTICES]
    found = {r.doc_id: r.license for r in find_licenses(table(spark, texts)).collect()}
    assert found == {len(other) + i: family for i, (family, _) in enumerate(NOTICES)}


def test_fingerprints_estimate_similarity(spark):
    words = prose(8, 800)
    pairs = [(" ".join(words), " ".join(words)), (" ".join(words), " ".join(words[:400] + prose(9, 400))),
             (" ".join(words), " ".join(prose(10, 800))), (None, ""), ("a b", "a b"), ("a b", "c d e f g h")]
    rows = (spark.createDataFrame(pairs, "a string, b string").coalesce(1)
            .select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
            .withColumn("near", likeness(F.col("a"), F.col("b"))).collect())
    assert [rows[i].near for i in (0, 3, 4)] == [1.0, 1.0, 1.0] and rows[0].a == rows[0].b
    assert rows[1].near == pytest.approx(1 / 3, abs=0.15) and rows[2].near < 0.1 and rows[5].near < 0.1


def test_targets_follow_weights_and_limits(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 1000), (None, 0)], "source string, source_size long")
    targets = {r.source: r.target for r in source_targets(sizes).collect()}
    assert targets["b"] == 30 and targets[None] == 0
    assert targets["a"] == pytest.approx(1980 / 4) and targets["c"] == pytest.approx(3 * 1980 / 4)


def test_the_mix_meets_its_targets(spark):
    docs = table(spark, [" ".join(prose(i, 1 + i % 40)) for i in range(300)] + [None, ""])
    servings, name = mix_documents(docs)
    rows = servings.collect()
    finish = [r[name["finish_time"]] for r in rows]
    assert finish == sorted(finish)
    taken = {}
    for r in rows:
        taken.setdefault((r.source, r[name["target"]]), []).append(r[name["served"]])
    assert len(taken) == 3 and all(abs(sum(v) - target) <= 2 for (_, target), v in taken.items())


def test_word_counts_of_the_mix(spark, tmp_path):
    draw = random.Random(4)
    rows = [(i, " ".join(prose(i, draw.choice([1, 30, 400]))), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(200)]
    rows += [rows[0], rows[0], (None, "x y z", "b"), (500, None, "c"), (501, "only one", "tiny")]
    schema = "doc_id long, text string, source string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    counts = mixed_word_counts(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.size) for r in counts) == sorted((str(k), len((t or "").split())) for k, t, _ in rows)
    assert all(0 <= r.taken <= 3 * r.size for r in counts)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    taken = {}
    for r in counts:
        total, target = taken.get(r.source_size, (0, 0))
        taken[r.source_size] = (total + r.taken, r.target)
    assert set(taken) == set(sizes.values()) and all(abs(got - target) <= len(sizes) + 1 for got, target in taken.values())
    assert sum(r.taken for r in counts) == sum(sizes.values())
    times = [r.finish_time for r in counts]
    assert times == sorted(times)


def test_held_out_quality(spark, data_root):
    scores = document_quality(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    held = scores.join(labels, "doc_id").filter("held_out").collect()
    assert sum(r.predicted == r.quality for r in held) / len(held) > 0.9


def test_quality_of_odd_documents(spark):
    docs = table(spark, [None, "", "word", " ".join(prose(11, 30_000))])
    labels = spark.createDataFrame([(0, None), (None, 1)], "doc_id long, quality int")
    scored, score = score_quality(docs, labels)
    assert score == "score_" and all(0 <= r[score] <= 1 for r in scored.collect()) and scored.count() == 4


def test_empty_tables_pass(spark):
    empty = table(spark, ["x"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert group_near_duplicates(empty).count() == 0
    assert drop_contaminated(empty, benchmark).count() == 0
    assert remove_secrets(empty).count() == 0
    assert find_licenses(empty).count() == 0
    assert mix_documents(empty)[0].count() == 0
    assert score_quality(empty, spark.createDataFrame([], "doc_id long, quality int"))[0].count() == 0
