"""Tests for language ID, perplexity, quality rules, license scanning and decontamination."""

import math
import textwrap
import time

import pytest

from celltally.core.joins import BROADCAST_BYTES_CONF
from celltally.llm import decontamination
from celltally.llm.decontamination import find_contamination
from celltally.llm.language_id import identify_languages, train_language_model
from celltally.llm.license_templates import LICENSE_NAMES, LICENSE_PASSAGES
from celltally.llm.licenses import scan_licenses
from celltally.llm.perplexity import (
    classify_by_perplexity,
    compute_language_thresholds,
    score_perplexity,
    train_kneser_ney,
)
from celltally.llm.quality_rules import apply_quality_rules
from tests.helpers import session_settings
from tests.llm import plain
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TextGenerator,
    collect_by_doc_id,
    documents,
)


def test_identifies_languages_of_held_out_texts(spark):
    generator = TextGenerator(7)
    langs = list(SYLLABLES) * 20
    train_df = documents(
        spark,
        [generator.prose(3, lang) for lang in langs] + ["thaner", "123"],
        [*langs, None, "dd"],
    )
    model = train_language_model(train_df)
    assert model.languages == list(SYLLABLES)
    assert (
        train_language_model(train_df.repartition(7)).prototypes == model.prototypes
    ).all()

    texts = [generator.line(6, lang).upper() for lang in langs] + [
        None,
        "",
        "12 + 34",
        "ελληνικό κείμενο εδώ",
    ]
    predictions_df = identify_languages(documents(spark, texts), model)
    *known, null, empty, digits, unknown = collect_by_doc_id(
        predictions_df, "lang_pred", "score", "kept"
    )
    assert [lang for lang, score, kept in known if kept and score <= 1] == langs
    assert null == empty == digits == ("und", 0, False)
    assert unknown[0] in SYLLABLES and not unknown[2]


def test_language_scores_match_reference_cosine_similarity(spark):
    generator = TextGenerator(27)
    langs = list(SYLLABLES) * 2
    train_texts = [generator.prose(2, lang) for lang in langs]
    texts = [generator.line(9, lang).upper() for lang in langs]
    model = train_language_model(documents(spark, train_texts, langs), dimensions=256)
    prototypes = [
        sum(plain.language_profile(text, 256) for text in train_texts[i::3])
        for i in range(3)
    ]
    assert model.prototypes.tolist() == [prototype.tolist() for prototype in prototypes]
    for text, actual in zip(
        texts,
        collect_by_doc_id(
            identify_languages(documents(spark, texts), model), "score", "lang_pred"
        ),
    ):
        profile = plain.language_profile(text, 256)
        score, lang = max(
            zip(
                (
                    profile
                    @ prototype
                    / math.sqrt((profile @ profile) * (prototype @ prototype))
                    for prototype in prototypes
                ),
                SYLLABLES,
            )
        )
        assert actual == (pytest.approx(score), lang)


def test_language_ties_are_broken_alphabetically(spark):
    docs = documents(spark, ["same text"] * 2, ["zz", "yy"])
    assert (
        collect_by_doc_id(
            identify_languages(docs, train_language_model(docs)), "lang_pred", "score"
        )
        == [("yy", 1)] * 2
    )


@pytest.mark.parametrize(("order", "max_hot_grams"), [(5, 300), (3, 1), (1, 1 << 22)])
def test_perplexity_matches_reference_model(spark, order, max_hot_grams):
    generator = TextGenerator(8)
    train_texts = [
        generator.prose(3, lang) for lang in list(SYLLABLES) * 4
    ] + EDGE_CASE_TEXTS
    texts = [generator.prose(2, lang) for lang in SYLLABLES] + [
        "QQ!! ZZ!!",
        *EDGE_CASE_TEXTS,
    ]
    model = train_kneser_ney(documents(spark, train_texts), order)
    reference = plain.KneserNey(train_texts, order)
    assert math.isclose(
        sum(
            reference.probability((*b"than"[: order - 1], byte)) for byte in range(256)
        ),
        1,
    )
    actual = collect_by_doc_id(
        score_perplexity(documents(spark, texts), model, max_hot_grams), "perplexity"
    )
    assert actual == [
        pytest.approx(reference.perplexity(text), rel=1e-4) if text else None
        for text in texts
    ]


def test_rejects_highest_perplexity_decile_per_language(spark):
    generator = TextGenerator(9)
    langs = ["aa"] * 10 + ["cc"] * 10 + [None] * 10
    model = train_kneser_ney(
        documents(spark, [generator.prose(60), generator.prose(2, "cc")]), 3
    )
    texts = [generator.prose(2, lang) if lang else "they all tie" for lang in langs]
    texts[0], texts[10] = texts[0].replace("e", "3"), texts[10].upper()
    actual = collect_by_doc_id(
        classify_by_perplexity(documents(spark, [*texts, None], [*langs, "aa"]), model),
        "threshold",
        "kept",
    )
    assert [doc_id for doc_id, (_, kept) in enumerate(actual) if not kept] == [
        0,
        10,
        30,
    ]
    assert len({threshold for threshold, _ in actual}) == 3


def test_language_thresholds_match_exact_quantiles(spark):
    generator = TextGenerator(28)
    sizes = {"aa": 200, "bb": 7, "cc": 1, None: 30}
    values_by_lang = {
        lang: sorted(float(generator.randint(2, 60)) for _ in range(size))
        for lang, size in sizes.items()
    }
    rows = [
        (lang, value)
        for lang, values in values_by_lang.items()
        for value in [*values, None]
    ]
    thresholds_df = compute_language_thresholds(
        spark.createDataFrame(rows, "lang string, perplexity double"), 0.75
    )
    assert dict(thresholds_df.collect()) == {
        lang: values[math.ceil(0.75 * len(values)) - 1]
        for lang, values in values_by_lang.items()
    }


def test_line_and_document_filters_match_brute_force(spark):
    generator = TextGenerator(29)
    fragments = [
        *generator.words(6),
        ".",
        "!",
        "?”",
        "。",
        " | ",
        " » ",
        "«",
        "…",
        "$",
        " ",
        " ",
        "©",
        "(c) 1999",
    ]
    footers = [f"{generator.line(3)} {{}}." for _ in range(20)]

    def generate_line():
        if generator.random() < 0.2:
            return generator.choice(footers).format(generator.randrange(500))
        return (
            generator.line(12)
            if generator.random() < 0.4
            else "".join(generator.choices(fragments, k=generator.randrange(14)))
        )

    texts = ["\n".join(generate_line() for _ in range(8)) for _ in range(150)]
    actual = collect_by_doc_id(
        apply_quality_rules(documents(spark, texts)), "base_failed", "kept_text", "kept"
    )
    for text, lines, (base_failed, *result) in zip(
        texts, plain.classify_lines(texts), actual, strict=True
    ):
        removed_chars = sum(len(line) for line, is_kept in lines if not is_kept)
        kept_text = "\n".join(line for line, is_kept in lines if is_kept)
        assert result == [
            kept_text,
            not base_failed and 100 * removed_chars <= 30 * len(text),
        ]
    assert {kept for base_failed, _, kept in actual if not base_failed} == {True, False}


def test_removes_multilingual_navigation_and_boilerplate_but_preserves_duplicate_documents(
    spark,
):
    # Synthetic site headers and footers.
    site_templates = [
        (
            "Home | News | Contact us.",
            "Read more...",
            "All rights reserved.",
            "This site has used cookies since {}.",
        ),
        (
            "Start › Archiv › Impressum.",
            "Weiterlesen …",
            "Alle Rechte vorbehalten.",
            "Zuletzt geändert {}.",
        ),
        (
            "Accueil · Boutique · Aide.",
            "Lire la suite. →",
            "Tous droits réservés.",
            "Mis à jour en {}.",
        ),
        (
            "Inicio > Noticias > Cultura.",
            "« Volver.",
            "Todos los derechos reservados.",
            "Visitas: {}.",
        ),
        ("首页 | 新闻 | 联系我们。", "阅读全文…", "版权所有。", "浏览{}次。"),
    ]
    generator, body_by_page = TextGenerator(30), {}
    for menu, *footer in site_templates:
        for year in range(2010, 2020):
            body = generator.prose(9)
            body_by_page["\n".join([menu, body, *footer]).format(year)] = body
    text_with_quotes = f"{generator.prose(3)}\nAlle Rechte vorbehalten.\n« Bonjour ! »\n{generator.prose(3)}"
    unchanged_texts = [text_with_quotes] + [generator.prose(4)] * 50
    actual = collect_by_doc_id(
        apply_quality_rules(documents(spark, [*body_by_page, *unchanged_texts])),
        "kept_text",
        "kept",
    )
    assert actual == [
        (text, True) for text in [*body_by_page.values(), *unchanged_texts]
    ]


def test_text_statistics_match_brute_force(spark):
    generator = TextGenerator(10)
    fragments = ["a ", "b ", "a\n", "#é|\r\n", "\n"]
    texts = [
        "".join(generator.choices(fragments, [9, 4, 2, 1, 1], k=size))
        for size in range(120)
    ]
    texts += ["x " * 8, "x " * 9, *EDGE_CASE_TEXTS]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    for text, actual in zip(
        texts,
        collect_by_doc_id(apply_quality_rules(documents(spark, texts)), *columns),
        strict=True,
    ):
        words = plain.words_of(text)
        lines = list(filter(plain.words_of, (text or "").split("\n")))
        word_chars = "".join(words)
        n_repeat_words = len(plain.find_repeated_positions([text], 8)[0])
        n_symbols, base_failed = sum(map(word_chars.count, "#*$%&|<>")), len(
            words
        ) < 20 or 100 * n_repeat_words > 30 * len(words)
        assert actual == (
            len(words),
            len(word_chars),
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeat_words,
            base_failed,
        )


def test_removes_bad_lines_then_rejects_documents_over_removal_threshold(spark):
    bad_lines = [
        "Home | News | Contact.",
        "Read more...",
        "© 2020. All Rights Reserved.",
        "no end",
        "BUY!! NOW!! $$$",
    ]
    long_text = TextGenerator(11).prose(12)
    short_text = TextGenerator(12).line(22)
    texts = [
        "\n".join([*bad_lines, "", long_text]),
        "\n".join([short_text, *bad_lines]),
        "Too short.",
    ]
    result_df = apply_quality_rules(documents(spark, texts))
    actual = collect_by_doc_id(
        result_df,
        "kept_text",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "kept",
    )
    assert actual == [
        ("\n" + long_text, 2, 1, 2, True),
        (short_text, 2, 1, 2, False),
        ("Too short.", 0, 0, 0, False),
    ]


def test_detects_license_notices_in_lines_sentences_and_paragraphs(spark):
    prose = TextGenerator(13).prose(5)
    licenses_by_text = {
        f"{prose}\nRELEASED under the MIT licence!\n{prose}": ["MIT"],
        "© Example Inc. All rights reserved.\nLicensed under CC BY-NC 4.0.": [
            "All-Rights-Reserved",
            "CC-BY-NC-4.0",
        ],
        f"{prose}\n\n{LICENSE_PASSAGES['GPL-2.0'].replace('This program', 'Frobnicator')}\n\n{prose}": [
            "GPL-2.0"
        ],
        f"{prose}\nShe studied at MIT and lost her license.": [],
        None: [],
    }
    assert collect_by_doc_id(
        scan_licenses(documents(spark, list(licenses_by_text))), "licenses"
    ) == list(licenses_by_text.values())


def test_wrapped_notice_without_blank_lines_matches_only_its_own_license(spark):
    # The text surrounding the notices is synthetic.
    prose = TextGenerator(24).prose(12)

    def format_header(name, width):
        return textwrap.indent(
            textwrap.fill(" ".join(LICENSE_PASSAGES[name].split()), width), "# "
        )

    licenses_by_text = {
        f"{prose}\n{format_header(name, width)}\n{prose}": [name]
        for name in LICENSE_PASSAGES
        for width in (30, 72)
    }
    for names in (["AGPL-3.0", "GPL-3.0"], ["BSD-2-Clause", "BSD-3-Clause"]):
        licenses_by_text[
            f"\n{prose}\n".join(format_header(name, 72) for name in names)
        ] = names
    licenses_by_text[
        "Licensed under the MIT License.\nLicensed under the Apache License, Version 2.0."
    ] = ["Apache-2.0", "MIT"]
    assert collect_by_doc_id(
        scan_licenses(documents(spark, list(licenses_by_text))), "licenses"
    ) == list(licenses_by_text.values())
    assert set(LICENSE_NAMES) <= set(LICENSE_PASSAGES)


def test_detects_every_license_passage_in_single_line_text(spark):
    # Pad with synthetic words so that the notices span block boundaries.
    padding = TextGenerator(26).words(250)
    texts = [
        " ".join([*padding, *passage.split(), *padding])
        for passage in LICENSE_PASSAGES.values()
    ]
    actual = collect_by_doc_id(
        scan_licenses(documents(spark, texts)), "licenses", "dice"
    )
    assert actual == [([name], 1) for name in LICENSE_PASSAGES]


def test_distinguishes_license_versions_variants_and_negations(spark):
    lgpl_notice = LICENSE_PASSAGES["LGPL-2.1"].replace("program", "library")
    licenses_by_text = {
        "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n Copyright (C) 2007": [
            "LGPL-3.0"
        ],
        f"GNU LESSER GENERAL PUBLIC LICENSE\n Version 2.1, February 1999\n\n{lgpl_notice}": [
            "LGPL-2.1"
        ],
        "GNU LIBRARY GENERAL PUBLIC LICENSE\n Version 2, June 1991": ["LGPL-2.0"],
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nCREATIVE COMMONS CORPORATION IS NOT": [
            "CC0-1.0"
        ],
        f"{LICENSE_PASSAGES['MPL-1.1']}\nAll Rights Reserved.": [
            "All-Rights-Reserved",
            "MPL-1.1",
        ],
        "This work is licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        f"This work is licensed under {LICENSE_NAMES['CC-BY-NC-ND-4.0'][1]}.": [
            "CC-BY-NC-ND-4.0"
        ],
        "This work is licensed under a Creative Commons Attribution 3.0 International License.": [],
        LICENSE_PASSAGES["GPL-2.0"].replace("version 2", "version 1"): [],
        "This project is licensed under the Example License.": [],
        "This project is **not** licensed under the MIT License.": [],
        "It isn't released under the Apache License, Version 2.0, but licensed under the MIT License.": [
            "MIT"
        ],
        "Do not copy. All rights reserved.": ["All-Rights-Reserved"],
    }
    assert (
        dict(
            zip(
                licenses_by_text,
                collect_by_doc_id(
                    scan_licenses(documents(spark, list(licenses_by_text))), "licenses"
                ),
            )
        )
        == licenses_by_text
    )


def test_license_scan_scales_linearly_with_repeated_notices(spark):
    def time_scan(n_lines):
        start = time.perf_counter()
        docs = documents(spark, ["All rights reserved.\n" * n_lines])
        assert collect_by_doc_id(scan_licenses(docs), "licenses", "dice") == [
            (["All-Rights-Reserved"], 1)
        ]
        return time.perf_counter() - start

    assert 15 * time_scan(10_000) > time_scan(100_000)


def test_license_scan_compares_every_word_window(spark):
    # A synthetic template and edited copies of it, with blank and repeated lines inserted.
    generator = TextGenerator(25)
    template = " ".join(generator.words(20))
    texts = []
    max_scores = []
    for _ in range(40):
        words = (
            generator.words(20)
            + generator.edited(template.split(), generator.randrange(3), ["new"])
            + generator.words(20)
        )
        lines = textwrap.wrap(" ".join(words), generator.randrange(12, 50))
        index = generator.randrange(len(lines))
        lines[index:index] = [lines[index], ""] * generator.choice([0, 1, 15])
        texts.append("\n".join(lines))
        max_scores.append(plain.max_dice_coefficient(texts[-1], template))
    templates_df = spark.createDataFrame(
        [("L", template)], "license string, text string"
    )
    actual = collect_by_doc_id(
        scan_licenses(documents(spark, texts), templates_df), "dice"
    )
    assert any(actual) and actual == [
        dice if dice >= 0.8 else None for dice in max_scores
    ]


@pytest.mark.parametrize("broadcast_bytes", ["0", "100000000"])
def test_size_bounds_do_not_prune_matching_templates(spark, broadcast_bytes):
    generator = TextGenerator(14)
    templates = {
        f"L{size}": generator.words(size) for size in (2, 4, 7, 10, 16, 40, 100)
    }
    bodies = [
        generator.edited(words, generator.randrange(2), ["new"])
        for words in list(templates.values()) * 25
    ]
    texts = [
        " ".join(
            (words + generator.words(99))[
                : round(len(words) * generator.uniform(0.6, 1.6))
            ]
        )
        for words in bodies
    ]
    rows = [(name, " ".join(words)) for name, words in templates.items()]
    max_scores = [
        max(plain.max_dice_coefficient(text, template) for _, template in rows)
        for text in texts
    ]
    with session_settings(spark, {BROADCAST_BYTES_CONF: broadcast_bytes}):
        templates_df = spark.createDataFrame(
            [*rows, *rows, (None, texts[0]), ("empty", None)],
            "license string, text string",
        )
        actual = collect_by_doc_id(
            scan_licenses(documents(spark, texts), templates_df), "dice"
        )
        assert actual == [dice if dice >= 0.8 else None for dice in max_scores]


@pytest.mark.parametrize("operator", [apply_quality_rules, scan_licenses])
def test_native_operator_plans_have_no_python_udfs_or_cross_joins(
    spark, capsys, operator
):
    operator(spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "rare_items"), [("0", 3), ("100000000", 0), ("100000000", 8)]
)
def test_contamination_matches_full_alignment(
    spark, monkeypatch, broadcast_bytes, rare_items
):
    monkeypatch.setattr(decontamination, "RARE_ITEMS", rare_items)
    generator = TextGenerator(15)
    common_phrase = "which of the following is".split()
    items = [common_phrase + generator.words(size) for size in (20, 30, 45, 60)]
    leaks = [
        generator.edited(item, generator.randrange(len(item) // 2), generator.words(50))
        for item in items * 10
    ]
    leaks += [items[0]] * 40 + [common_phrase] * 120
    texts = [
        f"{generator.line(generator.randrange(1, 150))} “{', '.join(leak).upper()}” {generator.line(9)}"
        for leak in leaks
    ]
    min_scores = [min(len(item), 26) for item in items] + [4]
    rows = [
        (item_id, " ".join(item))
        for item_id, item in enumerate([*items, ["of", "the"]])
    ]
    scores = [
        (doc_id, item_id, plain.alignment_score(item, text))
        for doc_id, text in enumerate(texts)
        for item_id, item in rows
    ]
    with session_settings(spark, {BROADCAST_BYTES_CONF: broadcast_bytes}):
        benchmark = spark.createDataFrame(
            [*rows, rows[0], (8, None), (9, "...")], "item_id long, text string"
        )
        actual = find_contamination(
            documents(spark, texts + EDGE_CASE_TEXTS), benchmark
        ).collect()
    assert sorted(row[:3] for row in actual) == [
        row for row in scores if row[2] >= min_scores[row[1]]
    ]


@pytest.mark.parametrize("broadcast_bytes", ["0", "100000000"])
def test_detects_edited_item_regardless_of_document_frequency(spark, broadcast_bytes):
    # A synthetic benchmark item and a copy with every fifth word replaced.
    generator = TextGenerator(21)
    words = generator.words(40)
    item = " ".join(words)
    edited_item = " ".join(
        "changed" if i % 5 == 4 else word for i, word in enumerate(words)
    )
    texts = [
        f"{generator.line(generator.randrange(1, 20))} {edited_item} {generator.line(5)}"
        for _ in range(1000)
    ]
    with session_settings(spark, {BROADCAST_BYTES_CONF: broadcast_bytes}):
        benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
        actual = collect_by_doc_id(
            find_contamination(documents(spark, texts), benchmark), "score"
        )
    assert actual == [plain.alignment_score(item, text) for text in texts]


def test_detects_long_excerpt_regardless_of_item_length(spark):
    # A synthetic benchmark item and excerpts of it, one with extra words inserted.
    generator = TextGenerator(22)
    words = [f"word{i}" for i in range(120)]
    with_insertions = [
        *words[:13],
        *(f"so so {word}" for word in words[13:110]),
        *words[110:],
    ]
    leaks = [words[50:62], words[50:63], words[:27], *[with_insertions] * 6]
    texts = [
        f"{generator.line(40 * i + 1)} {' '.join(leak)} {generator.line(9)}"
        for i, leak in enumerate(leaks)
    ]
    benchmark = spark.createDataFrame(
        [(1, " ".join(words))], "item_id long, text string"
    )
    actual = collect_by_doc_id(
        find_contamination(documents(spark, texts), benchmark), "doc_id", "score"
    )
    assert (
        actual
        == [
            (doc_id, plain.alignment_score(" ".join(words), text))
            for doc_id, text in enumerate(texts)
        ][1:]
    )


def test_short_item_requires_full_match_and_reports_word_offsets(spark):
    benchmark = spark.createDataFrame(
        [(None, "one two three four")], "item_id long, text string"
    )
    docs = documents(
        spark, ["one two three five", "so " * 50 + "One, two; three - four! And on."]
    )
    assert [tuple(row) for row in find_contamination(docs, benchmark).collect()] == [
        (1, None, 8, 1, 50, 54)
    ]


def test_detects_verbatim_and_edited_items_in_cjk_text(spark):
    # The questions and the surrounding text are synthetic.
    items = [
        "下列哪一种气体在空气中含量最多，请说明理由？",
        "日本でいちばん長い川はどれですか。",
        "𠮷野家",
    ]
    texts = [
        f"今天的练习如下：{items[0]}答案见后。",
        "请问下面哪一种气体在大气中含量最多, 请说出理由",
        f"問3{items[1]}",
    ]
    texts += ["x𠮷野家y", "空气中含有多种气体，其中一种最多。"]
    benchmark = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    actual = collect_by_doc_id(
        find_contamination(documents(spark, texts), benchmark),
        "doc_id",
        "item_id",
        "score",
    )
    assert actual == [(0, 0, 40), (1, 0, 31), (2, 1, 32), (3, 2, 6)]


def test_common_phrase_does_not_cause_candidate_pair_explosion(spark, monkeypatch):
    # Synthetic items and documents. The last document shares no word trigram with item 7 outside the common phrase.
    def generate_texts(prefix, count):
        return [
            f"which of the following {' '.join(f'{prefix}{n}x{i}' for i in range(24))}"
            for n in range(count)
        ]

    pair_counts = []
    original_pairs = decontamination._pairs

    def pairs_spy(*dfs):
        pairs_df = original_pairs(*dfs)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(decontamination, "_pairs", pairs_spy)
    items = generate_texts("item", 1000)
    edited_item = " ".join(
        "so" if i > 3 and i % 3 == 1 else word
        for i, word in enumerate(items[7].split())
    )
    benchmark = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    matches_df = find_contamination(
        documents(spark, [*generate_texts("doc", 1000), edited_item]), benchmark
    )
    assert collect_by_doc_id(matches_df, "doc_id", "item_id") == [
        (1000, 7)
    ] and pair_counts == [1]
