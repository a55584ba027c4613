"""Licence notice text used to build templates and synthetic training examples."""

import random

UNKNOWN = "unknown"

# The names under which each licence family is cited.
NAMES = {
    "AGPL": ["GNU Affero General Public License", "AGPL-3.0 license", "AGPLv3"],
    "Apache": [
        "Apache License, Version 2.0",
        "Apache-2.0 license",
        "Apache Software License",
    ],
    "BSD": ["BSD 3-Clause License", "BSD license", "BSD-style license"],
    "CC-BY": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC": [
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
    ],
    "CC-BY-ND": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives License"],
    "CC-BY-SA": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike License"],
    "GPL": [
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0 license",
        "GPLv2",
        "GPLv3",
    ],
    "ISC": ["ISC License"],
    "LGPL": ["GNU Lesser General Public License", "LGPL-2.1 license", "LGPLv3"],
    "MIT": ["MIT License", "MIT licence", "Expat license"],
    "MPL": ["Mozilla Public License, v. 2.0", "MPL-2.0 license"],
    "public-domain": ["CC0 1.0 Universal", "CC0 license", "Unlicense"],
}

# Format strings for citing a licence by name.
NOTICE_FORMATS = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
    "SPDX-License-Identifier: {}",
]

# Well-known sentences from public licence texts and their standard headers.
CLAUSES = {
    "Apache": [
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ],
    "MPL": [
        "If a copy of the MPL was not distributed with this file, You can obtain one at"
    ],
    "proprietary": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Todos los derechos reservados.",
        "Tous droits réservés.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ],
}

# Synthetic negatives that share vocabulary with notices but name no known licence.
OTHER_NAMES = [
    "Harbour Community License",
    "Example licence, version 2",
    "same terms",
    "supervision of a doctor",
]
HARD_NEGATIVES = [
    "She renewed her driving license at the public office.",
    "Researchers at MIT released a new version of the study.",
    "Wir kommen mit der Bahn und mit dem Rad.",
    "The Apache helicopter and the Apache web server share a name.",
    "The general public has all rights to be heard.",
    "All seats are reserved for members.",
    "The gnu is an antelope of the open plains.",
    "Please cc the editor by Friday.",
    "Creative work is discussed in the House of Commons.",
    "The domain is open to the public.",
    "Mozilla released a browser that also runs on BSD.",
    "You may use this file to test the software, free of charge.",
    "Permission was granted to copy the documentation.",
    "This work is a source of examples for any purpose.",
]
NOTICE_PREFIXES = ["", "", "", "Copyright (c) 2020 The Authors.", "© Example Ltd."]
NOTICE_SUFFIXES = [
    "",
    "",
    "",
    "See the LICENSE file for details.",
    "Contributions are welcome.",
]


def templates() -> list[dict]:
    """Return every citation and clause as a record with ``text`` and ``family``."""
    citations = [
        (fmt.format(name), family)
        for family, names in NAMES.items()
        for name in names
        for fmt in NOTICE_FORMATS
    ]
    excerpts = [
        (clause, family) for family, clauses in CLAUSES.items() for clause in clauses
    ]
    return [{"text": text, "family": family} for text, family in citations + excerpts]


def generate_augmented_notices(per_family: int = 120, seed: int = 0) -> list[dict]:
    """Generate notices and hard negatives, both augmented with word dropout and random prefixes and suffixes.

    Long clauses may also be cropped, except those of the GNU licences, which differ by a single word.
    """
    rng = random.Random(seed)

    def add_noise(text: str) -> str:
        words = text.split()
        if len(words) > 15 and "GNU" not in words and rng.random() < 0.5:
            start = rng.randrange(len(words) // 2)
            words = words[start : start + len(words) // 2]
        return " ".join(
            word
            for word in words
            if len(words) < 5 or "{}" in word or rng.random() > 0.15
        )

    def generate_notice(family: str, names: list[str], clauses: list[str]) -> dict:
        use_name = names and (not clauses or rng.random() < 0.6)
        body = (
            add_noise(rng.choice(NOTICE_FORMATS)).format(rng.choice(names))
            if use_name
            else add_noise(rng.choice(clauses))
        )
        # An explicit licence grant takes precedence over preceding "All rights reserved" boilerplate.
        prefixes = (
            NOTICE_PREFIXES
            if family == UNKNOWN
            else [*NOTICE_PREFIXES, "Copyright 2019 Example Inc. All rights reserved."]
        )
        return {
            "text": f"{rng.choice(prefixes)} {body} {rng.choice(NOTICE_SUFFIXES)}".strip(),
            "family": family,
        }

    known = [
        (family, NAMES.get(family, []), CLAUSES.get(family, []))
        for family in NAMES | CLAUSES
    ]
    unknown = [(UNKNOWN, OTHER_NAMES, []), *[(UNKNOWN, [], HARD_NEGATIVES)] * 2]
    return [
        generate_notice(*spec) for spec in known + unknown for _ in range(per_family)
    ]
