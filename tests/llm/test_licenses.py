import random
import re

from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from pastward.llm.license_rules import RULES, Rule
from pastward.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    create_documents_with_ids,
    words,
)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of": [
        "gpl-2.0"
    ],
    "SPDX-License-Identifier: GPL-3.0-or-later, or else LGPLv2.1": [
        "gpl-3.0",
        "lgpl-2.1",
    ],
    "Licensed under CC BY-NC-SA 4.0. Tous droits réservés.": [
        "all-rights-reserved",
        "cc-by-nc-sa",
    ],
    "Creative Commons Attribution-NonCommercial 4.0": ["cc-by-nc"],
    "Unauthorized copying of this file, via any medium is strictly prohibited": [
        "proprietary"
    ],
    "Meta Llama 3.1 Community License": ["llama"],
    "Permit licenses; submit license plates; der Hund mit Leine": [],
    # Standard file headers prescribed by the licenses.
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "mpl-2.0"
    ],
    "made available under the terms of the Eclipse Public License 2.0 which accompanies this": [
        "epl-2.0"
    ],
    "under the terms of the GNU Free Documentation License, Version 1.3 or any later version": [
        "gfdl-1.3"
    ],
    "GNU Affero General Public License as\n# published by the Free Software Foundation, either version 3": [
        "agpl-3.0"
    ],
    "the GNU Library General Public License version 2": ["lgpl-2.0"],
    "This Font Software is licensed under the SIL Open Font License, Version 1.1.": [
        "ofl-1.1"
    ],
    "Licensed under the EUPL, Version 1.2 only": ["eupl-1.2"],
    "Distributed under the Boost Software License, Version 1.0.": ["bsl"],
    "Use of this source code is governed by a BSD-style license that can be found in": [
        "bsd"
    ],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of": [
        "mit"
    ],
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy": [
        "bsl"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "Contains public sector information licensed under the Open Government Licence v3.0.": [
        "ogl"
    ],
    # URLs, identifiers and package metadata.
    "http://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0"],
    "https://www.gnu.org/licenses/gpl-3.0.html": ["gpl-3.0"],
    "https://www.gnu.org/licenses/agpl-3.0.txt": ["agpl-3.0"],
    "https://www.gnu.org/licenses/old-licenses/lgpl-2.1.html": ["lgpl-2.1"],
    "http://mozilla.org/MPL/2.0/": ["mpl-2.0"],
    "https://www.eclipse.org/legal/epl-2.0/": ["epl-2.0"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "https://creativecommons.org/publicdomain/zero/1.0/": ["cc0"],
    "SPDX-License-Identifier: MIT": ["mit"],
    "SPDX-License-Identifier: ISC": ["isc"],
    "SPDX-License-Identifier: Zlib": ["zlib"],
    "SPDX-License-Identifier: BSL-1.0": ["bsl"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "SPDX-License-Identifier: Unlicense": ["unlicense"],
    "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": [
        "apache-2.0",
        "llvm-exception",
    ],
    '{"version": "1.0.0", "license": "MIT"}': ["mit"],
    "Creative Commons Attribution-ShareAlike 3.0 Unported License": ["cc-by-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International": [
        "cc-by-nc-nd"
    ],
    # License keywords in unrelated contexts must not match.
    "The Apache helicopter flew over the general public, and MIT opened a new library.": [],
    "The eclipse was seen in the public square, two clauses after the commons rose.": [],
}


def test_assigns_most_specific_label_to_each_notice(spark):
    actual = collect_by_id(scan_licenses(create_documents(spark, NOTICES)))
    assert {notice: actual[i].labels for i, notice in enumerate(NOTICES)} == NOTICES
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
        for row in actual.values()
    )


def test_every_rule_passes_its_prefilter_and_matches(spark):
    def generate_phrase(rule):
        phrases = st.from_regex(
            rule.pattern.replace("~", "").replace(r"\w+", "book"), fullmatch=True
        )
        return find(
            phrases,
            lambda _: True,
            settings=settings(database=None, phases=[Phase.generate]),
        )

    assert len({rule.pattern for rule in RULES}) == len(RULES) > 200
    actual = collect_by_id(
        scan_licenses(
            create_documents(
                spark,
                [f"See: {generate_phrase(rule).replace(' ', ', ')}." for rule in RULES],
            )
        )
    )
    unmatched_rules = [
        rule
        for i, rule in enumerate(RULES)
        if (i, 1) not in {(d.rule, d.start) for d in actual[i].detections}
    ]
    assert unmatched_rules == []


def test_positions_and_suppression_match_brute_force(spark):
    phrases = [
        ("a b", 1),
        ("b", 1),
        ("b c", 2),
        ("a b c", 1),
        ("c d e", 2),
        ("d", 3),
        ("a b", 1),
        ("e a", 1),
        ("é k", 1),
    ]
    rules = [
        Rule(f"r{i}", priority, phrase.split()[-1], phrase)
        for i, (phrase, priority) in enumerate(phrases)
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b " * 400,
        *(
            ", ".join(rng.choices(["a b", "C", "d e", "x", "b"], k=12))
            for _ in range(60)
        ),
    ]
    for doc_id, row in collect_by_id(
        scan_licenses(create_documents(spark, texts), rules)
    ).items():
        doc_words = words(texts[doc_id])
        spans = [
            (i, i + len(phrase.split()), rule_index, priority)
            for rule_index, (phrase, priority) in enumerate(phrases)
            for i in range(len(doc_words))
            if doc_words[i : i + len(phrase.split())] == phrase.split()
        ]

        def suppresses(other, span):
            contains = (
                other[0] <= span[0]
                and other[1] >= span[1]
                and (other[:2] != span[:2] or other[2] < span[2])
            )
            return (
                contains
                if other[3] == span[3]
                else other[3] > span[3] and other[0] < span[1] and span[0] < other[1]
            )

        expected = sorted(
            (*span[:3], not any(suppresses(other, span) for other in spans))
            for span in spans
        )
        assert (
            row.n_words,
            [(d.start, d.end, d.rule, d.kept) for d in row.detections],
        ) == (len(doc_words), expected)


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark):
    scanned = scan_licenses(
        create_documents_with_ids(
            spark,
            [
                (1, "MIT license"),
                (1, "MIT license"),
                (None, "mit-license " * 20_000),
                (None, None),
            ],
        )
    )
    assert sorted(
        (row.doc_id or 0, len(row.detections)) for row in scanned.collect()
    ) == [(0, 0), (0, 20_000), (1, 1)]
    assert not re.search(
        "Python|Arrow|Pandas", scanned._jdf.queryExecution().optimizedPlan().toString()
    )
    assert scan_licenses(create_documents(spark, [])).collect() == []
