"""Licence family names and notice templates, and a generator of labelled training paragraphs based on them."""

import importlib
import inspect
import random
from collections.abc import Iterator
from typing import NamedTuple

UNKNOWN, NO_LICENCE = "unknown", "none"


class LicenceFamily(NamedTuple):
    """A licence family's common names and distinctive passages from its licence texts and standard notices."""

    names: tuple[str, ...]
    passages: tuple[str, ...] = ()


FAMILIES = {
    "agpl": LicenceFamily(
        ("GNU Affero General Public License", "AGPL-3.0", "AGPLv3"),
        (
            "your modified version must prominently offer all users interacting with it remotely through a network",
        ),
    ),
    "apache": LicenceFamily(
        (
            "Apache License, Version 2.0",
            "Apache License",
            "Apache-2.0",
            "Apache Software License",
        ),
        (
            "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
            'Unless required by applicable law or agreed to in writing, software is distributed on an "AS IS" BASIS',
        ),
    ),
    "bsd": LicenceFamily(
        ("BSD License", "BSD-3-Clause", "BSD-2-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided",
            "Redistributions of source code must retain the above copyright notice, this list of conditions",
        ),
    ),
    "cc-by": LicenceFamily(
        ("CC BY 4.0", "CC BY 3.0", "CC BY 2.0", "Creative Commons Attribution")
    ),
    "cc-by-nc": LicenceFamily(
        (
            "CC BY-NC",
            "CC BY-NC 4.0",
            "CC BY-NC-SA 3.0",
            "CC BY-NC-ND 4.0",
            "Creative Commons Attribution-NonCommercial",
        )
    ),
    "cc-by-nd": LicenceFamily(
        ("CC BY-ND", "CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives")
    ),
    "cc-by-sa": LicenceFamily(
        (
            "CC BY-SA",
            "CC BY-SA 4.0",
            "CC BY-SA 3.0",
            "Creative Commons Attribution-ShareAlike",
        )
    ),
    "gpl": LicenceFamily(
        (
            "GNU General Public License",
            "GNU General Public License, version 3",
            "GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPLv3",
        ),
        (
            "This program is free software: you can redistribute it under the terms of the GNU General Public License",
        ),
    ),
    "isc": LicenceFamily(
        ("ISC License",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ),
    ),
    "lgpl": LicenceFamily(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "LGPL-2.1",
            "LGPL-3.0",
        )
    ),
    "mit": LicenceFamily(
        ("MIT License", "Expat License", "SPDX-License-Identifier: MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "this permission notice shall be included in all copies or substantial portions of the Software",
        ),
    ),
    "mpl": LicenceFamily(
        ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one at",
        ),
    ),
    "proprietary": LicenceFamily(
        (),
        (
            "All rights reserved.",
            "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
        ),
    ),
    "public-domain": LicenceFamily(
        ("CC0 1.0", "Creative Commons Zero", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "dedicated to the public domain",
        ),
    ),
}

# Generic keywords that indicate a licence notice of any family.
NOTICE_KEYWORDS = (
    "copyright",
    "licence",
    "licenced",
    "license",
    "licensed",
    "permission is granted",
    "permission is hereby granted",
    "public domain",
    "redistribution and use",
    "rights reserved",
)
# Templates for notices that cite a licence by name.
_NOTICE_TEMPLATES = (
    "{}",
    "License: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}. See the LICENSE file for details.",
    "This work is licensed under the {}.",
    "This text is available under {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
    "Copyright 2020 The Authors. All rights reserved. Licensed under the {}.",
    "SPDX-License-Identifier: {}",
)
# Name templates for licences outside the known families, filled in with a placeholder word.
_UNKNOWN_LICENCE_TEMPLATES = (
    "{} License",
    "{} Licence",
    "{} Public License",
    "{} Software License, Version 2.0",
    "{} License 1.0",
)
# Standard library modules whose docstrings provide real prose as negative examples.
_PROSE_MODULES = (
    "argparse",
    "collections",
    "decimal",
    "difflib",
    "json",
    "logging",
    "pickle",
    "statistics",
    "zipfile",
)
# Ordinary sentences that share words with licence notices.
_HARD_NEGATIVES = (
    "Her fishing license expired in the spring.",
    "The bar is licensed to sell wine until midnight.",
    "The general public may use the library free of charge.",
    "They studied at MIT and later worked for Mozilla.",
    "Wir fahren mit dem Zug und mit dem Rad.",
    "The Apache server was updated to version 2.0 last week.",
    "A gnu is a large antelope.",
    "All seats are reserved, and human rights apply to all.",
    "The album was released under a new name, and this work is creative.",
    "See the file for details of the terms and conditions of the source.",
    "The engine has 50 cc, and the commons are open by 4.",
    "You may obtain a copy of this program from the authors.",
    "The software is distributed in the public interest; the domain is for sale.",
)


def generate_training_paragraphs(
    per_class: int = 160, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield varied ``(text, label)`` training examples for every licence family, "unknown" and "none"."""
    rng = random.Random(seed)
    licence_words = " ".join(
        text
        for family in FAMILIES.values()
        for text in (*family.names, *family.passages)
    ).split()
    noise_words = [
        word
        for word in licence_words + " ".join(_NOTICE_TEMPLATES).split()
        if word.isalpha() and word != "Unlicense"
    ]

    def generate_noise(max_words: int) -> str:
        return " lorem ".join(rng.choices(noise_words, k=rng.randint(0, max_words)))

    def apply_word_dropout(passage: str) -> str:
        words = passage.split()
        return " ".join(word for word in words if len(words) < 8 or rng.random() > 0.1)

    yield from ((paragraph, NO_LICENCE) for paragraph in _load_stdlib_prose())
    for _ in range(per_class):
        for label, family in FAMILIES.items():
            cite_by_name = family.names and (not family.passages or rng.random() < 0.7)
            if cite_by_name:
                text = rng.choice(_NOTICE_TEMPLATES).format(rng.choice(family.names))
            else:
                text = apply_word_dropout(rng.choice(family.passages))
            yield f"{generate_noise(3)} lorem {text}", label
        yield rng.choice(_NOTICE_TEMPLATES[1:]).format(
            rng.choice(_UNKNOWN_LICENCE_TEMPLATES).format("Lorem")
        ), UNKNOWN
        yield apply_word_dropout(rng.choice(_HARD_NEGATIVES)), NO_LICENCE
        yield from (
            (f"lorem {generate_noise(max_words)}", NO_LICENCE)
            for max_words in (1, 2, 4, 12)
        )


def _load_stdlib_prose() -> list[str]:
    modules = list(map(importlib.import_module, _PROSE_MODULES))
    doc_sources = [
        *modules,
        *(
            member
            for module in modules
            for _, member in inspect.getmembers(module, callable)
        ),
    ]
    paragraphs = {
        paragraph
        for source in doc_sources
        for paragraph in (inspect.getdoc(source) or "").split("\n\n")
    }
    return sorted(
        text
        for text in paragraphs
        if not any(keyword in text.lower() for keyword in NOTICE_KEYWORDS)
    )
