"""Licence declaration templates, grouped by licence family."""

# Licence names and their SPDX identifiers.
NAMES = {
    "AGPL": ["the GNU Affero General Public License", "the GNU AGPL", "the AGPLv3"],
    "Apache": [
        "the Apache License, Version 2.0",
        "the Apache License",
        "the Apache 2.0 License",
    ],
    "BSD": [
        "the BSD License",
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "a BSD-style license",
    ],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "a Creative Commons Attribution-NonCommercial",
    ],
    "CC-BY-ND": ["CC BY-ND", "a Creative Commons Attribution-NoDerivatives"],
    "CC-BY-SA": ["CC BY-SA", "a Creative Commons Attribution-ShareAlike"],
    "GFDL": ["the GNU Free Documentation License", "the GFDL"],
    "GPL": ["the GNU General Public License", "the GNU GPL", "the GPLv2", "the GPLv3"],
    "LGPL": [
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the LGPL",
    ],
    "MIT": ["the MIT License", "the Expat License"],
    "MPL": ["the Mozilla Public License", "the MPL 2.0"],
    "public-domain": ["CC0 1.0", "the Unlicense"],
}
IDENTIFIERS = {
    "AGPL": ["AGPL-3.0"],
    "Apache": ["Apache-2.0"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    "CC-BY": ["CC-BY-4.0"],
    "CC-BY-NC": ["CC-BY-NC-4.0"],
    "CC-BY-ND": ["CC-BY-ND-4.0"],
    "CC-BY-SA": ["CC-BY-SA-4.0"],
    "GFDL": ["GFDL-1.3"],
    "GPL": ["GPL-2.0", "GPL-3.0"],
    "LGPL": ["LGPL-2.1", "LGPL-3.0"],
    "MIT": ["MIT"],
    "MPL": ["MPL-2.0"],
    "public-domain": ["CC0-1.0", "Unlicense"],
}

# Phrases from standard licence notices that identify a family without requiring the licence name.
NOTICES = {
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met"
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files"
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "proprietary": [
        "All rights reserved",
        "No part of this publication may be reproduced",
        "Unauthorized copying of this file is strictly prohibited",
    ],
    "public-domain": [
        "released into the public domain",
        "dedicated to the public domain",
    ],
}

# Boilerplate that commonly precedes or follows a template but does not identify the family.
NOTICE_PREFIXES = [
    "",
    "Licensed",
    "Released",
    "Distributed",
    "This work is licensed",
    "You can redistribute it",
]
NOTICE_SUFFIXES = [
    "",
    "version 2",
    "version 3",
    "4.0",
    "4.0 International License",
    "see the license file for details",
]

# Sentences that share words with the templates but declare none of their licences.
HARD_NEGATIVES = [
    "Licensed under the terms of a commercial agreement",
    "Released under the Example Community License, version 2.0",
    "The license to practise was suspended",
    "The general public is free to attend",
    "She studied at MIT under a mathematician",
    "The Apache server was updated to version 2.0",
    "All seats are reserved, and the rights to the film were sold",
    "The creative use of the commons",
]


def templates() -> list[tuple[str, str]]:
    """Return the built-in templates as (licence family, declaration text) pairs."""
    patterns = [
        (NAMES, "under {}"),
        (NAMES, "under the terms of {}"),
        (IDENTIFIERS, "SPDX-License-Identifier: {}"),
        (NOTICES, "{}"),
    ]
    return [
        (family, pattern.format(phrase))
        for phrases_by_family, pattern in patterns
        for family in phrases_by_family
        for phrase in phrases_by_family[family]
    ]
