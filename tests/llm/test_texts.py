"""Text operators against brute force, a reference tokenizer and hand-made rows."""

import hashlib
import math
import os
import re

import numpy as np
import pytest

from thermoload.llm import bpe, hmm, licences, mixing, ngram_join, personal_data, toxicity

WORD = re.compile("[^\x20\x09-\x0d]+")


def _docs(spark, texts, sources=None):
    rows = [(i, t, (sources or {}).get(i, "a"), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row string")


def _sentence(rng, n):
    return " ".join("".join(rng.choice(list("abcdefghij"), 4)) for _ in range(n))


def test_licence_rules_take_full_texts_before_notices(spark):
    texts = [
        None, "", "Nothing here.", "Released under the MIT License.\nMore text.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. "
        "The above copyright notice and this permission notice shall be included in all copies. "
        "The software is provided \"as is\".",
        "GNU General Public License, version 3. Some words. Licensed under CC BY-NC 4.0.",
    ]
    got = {r.doc_id: r.licences for r in licences.scan_licences(_docs(spark, texts)).collect()}
    assert got == {0: [], 1: [], 2: [], 3: ["MIT"], 4: ["MIT"], 5: ["GPL-3.0", "CC-BY-NC"]}


def test_licence_names_and_versions_behind_colons_and_semicolons(spark):
    gnu = (
        "you can redistribute it and/or modify it under the terms of the GNU {} as published by the\nFree Software "
        "Foundation; either version {} of the License, or (at your option) any later version."
    )
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:\n * Redistributions of source code must retain the notice;\n"
        " * Redistributions in binary form must reproduce the notice."
    )
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy, subject to these conditions: "
        "The above copyright notice and this permission notice shall be included in all copies."
    )
    expected = {
        gnu.format("General Public License", 2): ["GPL-2.0"],
        gnu.format("General Public License", 3): ["GPL-3.0"],
        gnu.format("Lesser General Public License", 2.1): ["LGPL-2.1"],
        "// SPDX-License-Identifier: MIT\n#include <a.h>": ["MIT"],
        "# SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0 OR EUPL-1.2)\nimport a": ["GPL-2.0", "EUPL-1.2"],
        "Name: a\nLicense: MIT\nAuthor: b": ["MIT"],
        "License: Apache 2.0": ["Apache-2.0"],
        "License: unclear": [],
        "Under LGPLv3.": ["LGPL-3.0"],
        "Under the MPL 2.0.": ["MPL-2.0"],
        "Under the MIT License; parts under the Apache License, Version 2.0.": ["Apache-2.0", "MIT"],
        "GNU General Public License version 2; Mozilla Public License version 3": ["GPL-2.0"],
        bsd: ["BSD-2-Clause"],
        mit: ["MIT"],
        "All rights reserved; see the file LICENSE for details.": ["all-rights-reserved", "unknown-licence"],
        "The data are in the public domain; the code has the MIT License.": ["public-domain", "MIT"],
    }
    got = {r.doc_id: r.licences for r in licences.scan_licences(_docs(spark, list(expected))).collect()}
    assert [got[i] for i in range(len(expected))] == list(expected.values())


def test_ngram_join_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE_SETS", 10)
    rng = np.random.default_rng(1)
    texts = [None, "", " \n", "one two", "One two", "one two three four"]
    for size in (12, 60, 200):
        base = _sentence(rng, size).split()
        for changes in range(15):
            words = list(base)
            for at in rng.integers(0, size, changes // 3):
                words[at] = "new"
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = ngram_join.join_ngrams(_docs(spark, texts), width=3, percent=90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert ngram_join.join_ngrams(_docs(spark, texts).limit(0)).count() == 0


def test_links_exactly_at_the_threshold_are_kept_and_templates_are_not_compared(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "CHUNK_NGRAMS", 50)
    monkeypatch.setattr(ngram_join, "LEAST_BLOCKS", 3)
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(4000)]
    texts, expected = [], []
    # Single words as n-grams: 90 common ones and 5 own ones each are 90 %, with 6 own ones it is less.
    for pair in range(40):
        chosen = list(rng.choice(words, 102, replace=False))
        own = 5 + pair % 2
        first = len(texts)
        for at in (90, 90 + own):
            texts.append(" ".join(rng.permutation(chosen[:90] + chosen[at : at + own])))
        expected += [first, first if own == 5 else first + 1]
    template = [f"t{i}" for i in range(60)]
    for page in range(50):
        expected.append(len(texts))
        texts.append(" ".join(template + [f"p{page}x{i}" for i in range(40)]))
    docs = _docs(spark, texts).repartition(3)
    got = {r.doc_id: r.component_id for r in ngram_join.join_ngrams(docs, width=1, percent=90).collect()}
    assert [got[i] for i in range(len(texts))] == expected
    pages = ngram_join.candidates(docs.where("doc_id >= 80"), 1, 90, ngram_join.signatures(docs, 1))
    assert pages.count() == 0


def test_linked_sets_have_an_equal_part_and_few_marks():
    rng = np.random.default_rng(6)
    for percent in (80, 90):
        for n in [*range(9, 60), 200, 1000]:
            both = rng.integers(0, 2**63, n, dtype=np.uint64)
            # As many own n-grams as the threshold allows, all on one side or on both.
            own = n * (100 - percent) // percent
            cut = int(rng.integers(0, own + 1))
            extra = rng.integers(0, 2**63, own, dtype=np.uint64)
            a, b = (ngram_join.part_marks(np.concatenate([both, x]), percent) for x in (extra[:cut], extra[cut:]))
            assert own == 0 or len(np.intersect1d(a, b))
            assert n < 200 or len(a) < (0.7 if percent == 80 else 0.35) * n


def test_encoding_equals_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    reference = tokenizers.Tokenizer.from_file(path)
    texts = [None, "", "It's HERE, isn't it?", "a<|endoftext|>b", "ΑΣ Σ İ ß é 日本 👍🏽", "a" * 5000, "x\x85y᠎z 12½"]
    for row in bpe.tokenize(_docs(spark, texts), bpe.vocabulary_text()).collect():
        ids = reference.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        assert (row.token_ids, row.n_tokens) == (ids, len(ids))
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_personal_data_formats_and_redaction(spark):
    # Addresses and numbers are made up for the test; the card number is a published test number.
    text = "é write to ann.b@mail.example.org, or +1 (555) 010-9999. Card 4111 1111 1111 1111 from 10.0.0.255 not 10.0.0.256"
    docs = _docs(spark, [text, None, "", "@@ a@b 1.2.3 +12", text])
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    found = [text[s.start : s.end] for s in rows[0].known]
    assert found == ["ann.b@mail.example.org", "+1 (555) 010-9999", "4111 1111 1111 1111", "10.0.0.255"]
    assert rows[4].known == rows[0].known and not any(rows[i].known for i in (1, 2, 3))
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[0] == clean[4] == "é write to [email], or [phone]. Card [card] from [ip] not 10.0.0.256"
    assert (clean[1], clean[2], clean[3]) == (None, "", "@@ a@b 1.2.3 +12")


def test_words_after_a_telling_context_are_personal_data(spark):
    texts = [f"my account mail user{i}@example.org today" for i in range(40)] + ["my account mail 99887766 today", "sum 99887755"]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(_docs(spark, texts)).collect()}
    assert [(s.start, s.kind) for s in rows[40].found] == [(16, 0)] and not rows[41].found


def test_found_identifiers_lead_to_further_ones_and_are_marked_everywhere(spark):
    # Addresses and numbers are made up for the test.
    texts = [f"my account mail user{i}@example.org today" for i in range(60)]
    texts += [f"my account mail 9988770{i} today" for i in range(8)] + [f"the customer reference 9988770{i} today" for i in range(8)]
    last = ["the customer reference 55443322 today", "see (99887701), please", "my account mail (415) 555 2671 today", "in 2020 415-555-2671.", "sum 11223344"]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(_docs(spark, texts + last)).collect()}
    found = [[t[s.start : s.end] for s in rows[len(texts) + i].found] for i, t in enumerate(last)]
    assert found == [["55443322"], ["(99887701"], ["(415) 555 2671"], ["415-555-2671"], []]


def _shared_targets(sizes, weights=(5, 2, 1), most=3):
    """Targets by handing out the excess of full sources again until none is above its limit."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_ = sum(weight[s] for s in names if s not in full)
        targets = {s: most * sizes[s] if s in full else left * weight[s] / open_ for s in names}
        above = {s for s in names if s not in full and targets[s] > most * sizes[s]}
        if not above:
            return targets
        full |= above


@pytest.mark.parametrize("broadcast_bytes", [16_000_000, -1])
def test_mix_reaches_the_targets_of_each_source(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(3)
    names = [None, "a", "b", "c"]
    texts = ["w " * int(n) for n in rng.integers(0, 200, 800)]
    docs = _docs(spark, texts, {i: names[min(i % 7, 3)] for i in range(800)})
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 800 and all(0 <= r.taken <= 3 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    assert math.isclose(sum(targets.values()), total, rel_tol=1e-9)
    expected = _shared_targets({r.source: r.source_size for r in rows})
    for source, target in targets.items():
        assert math.isclose(target, expected[source], rel_tol=1e-9)
        own = [r for r in rows if r.source == source]
        assert target <= 3 * own[0].source_size * (1 + 1e-9)
        assert abs(sum(r.taken for r in own) - target) <= 0.01 * target + 1
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_language_model_counts_words_and_beats_single_words(spark):
    rng = np.random.default_rng(4)
    words = [["ka", "ko", "ki", "ku"], ["la", "lo", "li", "lu"]]
    texts = [" ".join(rng.choice(words[i % 2], 60)) for i in range(60)] + [None, "", "Unseen KA"]
    docs = _docs(spark, texts)
    rows = {r.doc_id: r for r in hmm.score_texts(docs, docs.where("doc_id < 60")).collect()}
    assert (rows[60].n_tokens, rows[61].n_tokens, rows[62].n_tokens, rows[62].n_known) == (1, 1, 3, 2)
    assert rows[0].train_tokens == 60 * 61
    assert math.isclose(rows[60].base_score, math.log10(61 / (3660 + 10)), rel_tol=1e-9)
    assert sum(rows[i].score - rows[i].base_score for i in range(60)) > 0


def test_forward_recursion_sums_over_all_state_paths():
    rng = np.random.default_rng(5)
    move = rng.dirichlet(np.ones(hmm.STATES), hmm.STATES)
    emit = rng.dirichlet(np.ones(hmm.CLASSES), hmm.STATES).T
    model = hmm.Model(np.full(hmm.STATES, 1 / hmm.STATES), move, emit)
    tokens = np.array([5, 9, 5])
    alpha = model.start * emit[5]
    for t in tokens[1:]:
        alpha = (alpha @ move) * emit[t]
    assert math.isclose(model.score(tokens, np.array([0, 3]))[0], math.log(alpha.sum()), rel_tol=1e-12)


def test_toxicity_learns_words_and_survives_missing_labels(spark):
    rng = np.random.default_rng(6)
    # "grobnik" is an insult made up for the test.
    texts = [_sentence(rng, 40) + (" you grobnik" if i % 4 == 0 else "") for i in range(800)] + [None, ""]
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(700, None)], "doc_id long, toxic int")
    rows = toxicity.fit(docs, labels).score(docs).collect()
    assert len(rows) == 802 and all(0 <= r.score <= 1 for r in rows)
    fresh = [r for r in rows if 600 <= r.doc_id < 800]
    assert sum(r.predicted == int(r.doc_id % 4 == 0) for r in fresh) >= 190
    assert toxicity.fit(docs, labels.limit(0)).score(docs).where("predicted = 1").count() == 0
