import random
import re

import pytest

from linepulse.llm import licence_templates as wording
from linepulse.llm.licences import scan_licences
from tests.llm.corpora import (
    make_edge_case_rows,
    to_multiset,
    documents,
    generate_prose,
)

NOTICES = {
    "Released under the MIT License.": "MIT",
    "released  under the mit LICENCE": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "This text is licensed under the GNU General Public License, version 2.": "GPL-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Copyright (c) 2031 Made-Up Company, all rights reserved.": "All-Rights-Reserved",
    "// SPDX-License-Identifier: BSD-2-Clause": "BSD-2-Clause",
    "The pilot was released under caution and kept the license.": None,
}


def test_detects_notice_embedded_in_long_text(spark):
    rows = [
        (n, f"{generate_prose(n, 3000)}\n{notice}\n{generate_prose(-n, 50)}")
        for n, notice in enumerate(NOTICES)
    ]
    assert set(
        to_multiset(scan_licences(documents(spark, rows)), "doc_id", "licence")
    ) == set(enumerate(NOTICES.values()))


def test_full_texts_match_despite_reformatting_copyright_lines_and_minor_edits(spark):
    mit = f"Copyright 2031 Made Up\n\n{wording.MIT_GRANT}\n\n{wording.MIT_CONDITIONS}".replace(
        "AUTHORS", "MAKERS"
    )
    bsd = "\n\n".join(
        [wording.BSD_GRANT, wording.BSD_THIRD_CLAUSE, wording.BSD_DISCLAIMER]
    )
    header = "".join(f"# {line}\n" for line in wording.APACHE_HEADER.splitlines())
    multi_licence = f"{header}#\n{generate_prose(1, 400)}. All rights reserved. {generate_prose(2, 5)}"
    results = {
        row.doc_id: row
        for row in scan_licences(
            documents(spark, enumerate([mit, bsd, multi_licence]))
        ).collect()
    }
    assert [results[n].licences for n in range(3)] == [
        ["MIT"],
        ["BSD-3-Clause"],
        ["All-Rights-Reserved", "Apache-2.0"],
    ]
    assert any(
        match.passage == mit and 0.95 < match.dice < 1 for match in results[0].matches
    )


def test_detects_every_full_licence_text_in_long_document(spark):
    full_templates = [
        (licence, text) for licence, text in wording.default_templates() if "\n" in text
    ]
    # The articles and source files surrounding the licences are synthetic.
    cases = [
        (licence, f"{generate_prose(1, 900)}. {text}\n{generate_prose(2, 900)}")
        for licence, text in full_templates
    ]
    cases += [
        (licence, f"{generate_prose(3, 900)}\n\n{text}")
        for licence, text in full_templates
    ]
    cases += [
        (licence, f"{re.sub('(?m)^', '# ', text)}\nimport os\n{generate_prose(4, 900)}")
        for licence, text in full_templates
    ]
    results = sorted(
        scan_licences(documents(spark, enumerate(text for _, text in cases))).collect()
    )
    assert [(row.licence, row.dice) for row in results] == [
        (licence, 1) for licence, _ in cases
    ]
    for row, (licence, text) in zip(results, full_templates * 3, strict=True):
        assert re.findall(r"\w+", text) in [
            re.findall(r"\w+", match.passage) for match in row.matches
        ]
        assert not licence.startswith("BSD") or row.licences == [licence]


def test_distinguishes_adjacent_similar_licences(spark):
    bsd2 = f"{wording.BSD_GRANT}\n\n{wording.BSD_DISCLAIMER}".replace(
        "COPYRIGHT HOLDER", "AUTHOR"
    )
    bsd3 = "\n\n".join(
        [wording.BSD_GRANT, wording.BSD_THIRD_CLAUSE, wording.BSD_DISCLAIMER]
    )
    padded = f"{wording.BSD_GRANT}\n" + "again.\n\n" * 2000 + wording.BSD_DISCLAIMER
    texts = [
        f"{bsd2}\n\n{bsd3}",
        f"{bsd3}\n\n{bsd2}",
        f"{bsd3}\n\n{bsd3}",
        f"All rights reserved.\n{bsd2}",
        padded,
    ]
    texts.append(
        wording.GNU_HEADER.format("General Public License", 3)
        + " Not the GNU Lesser General Public License."
    )
    rows = [
        (n, f"{generate_prose(n, 500)}\n{text}\n{generate_prose(-n, 500)}")
        for n, text in enumerate(texts)
    ]
    assert [
        row.licences for row in sorted(scan_licences(documents(spark, rows)).collect())
    ] == [
        ["BSD-2-Clause", "BSD-3-Clause"],
        ["BSD-2-Clause", "BSD-3-Clause"],
        ["BSD-3-Clause"],
        ["All-Rights-Reserved", "BSD-2-Clause"],
        ["BSD-2-Clause"],
        ["GPL-3.0"],
    ]


@pytest.mark.parametrize("threshold", [0.4, 0.8, 1.0])
def test_finds_best_dice_score_across_all_sentence_spans(spark, threshold):
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(60)]
    templates = [
        (f"L{n}", " ".join(rng.choices(vocabulary, k=rng.randint(2, 30))))
        for n in range(8)
    ]

    def extract_bigrams(text):
        words = text.split()
        return set(zip(words, words[1:]))

    def add_noise(text):
        sampled_words = [word for word in text.split() if rng.random() > 0.05]
        words = (
            rng.choices(vocabulary, k=20)
            + sampled_words
            + rng.choices(vocabulary, k=20)
        )
        return "".join(
            word + rng.choices([" ", "\n", ". ", "\n\n"], [9, 1, 1, 1])[0]
            for word in words
        )

    def compute_best_dice(text):
        sentences = re.split(r"[.\n]+", text)
        template_bigrams = [extract_bigrams(text) for _, text in templates]
        span_bigrams = [
            extract_bigrams(" ".join(sentences[start:stop]))
            for stop in range(len(sentences) + 1)
            for start in range(stop)
        ]
        dice = max(
            2 * len(span & template) / (len(span) + len(template))
            for span in span_bigrams
            for template in template_bigrams
        )
        return dice if dice >= threshold else None

    rows = [(n, add_noise(templates[n % 8][1])) for n in range(200)]
    actual = to_multiset(
        scan_licences(documents(spark, rows), templates, threshold), "doc_id", "dice"
    )
    assert set(actual) == {(doc_id, compute_best_dice(text)) for doc_id, text in rows}


@pytest.mark.parametrize("threshold", [0.4, 0.8, 1.0])
def test_pruning_has_no_false_negatives(spark, threshold):
    rng = random.Random(1)
    vocabulary = ["w" * (1 + n % 7) + str(n) for n in range(300)]
    templates = [
        (f"L{n:02}", " ".join(rng.choices(vocabulary, k=rng.randint(2, 30))))
        for n in range(12)
    ]

    def add_noise(text):
        words = [word for word in text.split() if rng.random() > 0.07][
            : rng.randint(1, 40)
        ]
        return " ".join(words + rng.choices(vocabulary, k=rng.choice([0, 0, 2, 12])))

    def find_best_match(text):
        bigrams, *template_bigrams = (
            set(zip(words, words[1:]))
            for words in map(str.split, [text, *dict(templates).values()])
        )
        dice, name = max(
            zip(
                (
                    2 * len(bigrams & other) / (len(bigrams) + len(other))
                    for other in template_bigrams
                ),
                dict(templates),
            )
        )
        return (dice, name) if dice >= threshold else (None, None)

    rows = [(n, add_noise(templates[n % 12][1])) for n in range(400)]
    actual = to_multiset(
        scan_licences(documents(spark, rows), templates, threshold),
        "doc_id",
        "dice",
        "licence",
    )
    assert set(actual) == {(doc_id, *find_best_match(text)) for doc_id, text in rows}


def test_edge_case_rows_have_no_matches_and_plan_has_no_shuffle(spark):
    result_df = scan_licences(documents(spark, make_edge_case_rows()))
    assert [row[1:] for row in result_df.collect()] == [(None, None, [], [])] * len(
        make_edge_case_rows()
    )
    assert not re.search(
        "Exchange|Join", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_rejects_template_with_fewer_than_two_words(spark):
    with pytest.raises(ValueError, match="fewer than two words"):
        scan_licences(documents(spark, []), [("short", "word")])
