"""Reference text for license detection: license names and excerpts from standard notices."""

from __future__ import annotations

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"

# License grant phrases; {} is a placeholder for the license name.
GRANT_PHRASES = (
    "licensed under {}",
    "released under {}",
    "distributed under {}",
    "available under {}",
    "published under {}",
    "provided under {}",
    "under the terms of {}",
    "governed by {}",
    "covered by {}",
    "subject to {}",
    "license: {}",
    "SPDX-License-Identifier: {}",
)

# Names and SPDX identifiers for each license family, without versions.
NAMES = {
    "MIT": ("MIT", "Expat"),
    "Apache": ("Apache",),
    "BSD": ("BSD", "2-Clause BSD", "3-Clause BSD", "New BSD", "Simplified BSD"),
    "ISC": ("ISC",),
    "Zlib": ("zlib",),
    "Boost": ("Boost Software",),
    "Artistic": ("Artistic License",),
    "MPL": ("MPL", "Mozilla Public"),
    "EPL": ("EPL", "Eclipse Public"),
    "GPL": ("GPL", "GPLv2", "GPLv3", "GNU GPL", "GNU General Public"),
    "LGPL": (
        "LGPL",
        "LGPLv2",
        "LGPLv3",
        "GNU LGPL",
        "GNU Lesser General Public",
        "GNU Library General Public",
    ),
    "AGPL": ("AGPL", "AGPLv3", "GNU AGPL", "GNU Affero General Public"),
    "GFDL": ("GFDL", "GNU FDL", "GNU Free Documentation"),
    "CC-BY": ("CC BY", "Creative Commons Attribution"),
    "CC-BY-SA": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "CC-BY-ND": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ),
    "public-domain": ("CC0", "Creative Commons Zero", "Unlicense"),
}

# Excerpts from each family's standard license texts and notices.
NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "Apache": (
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements.",
        "www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely",
    ),
    "Boost": (
        "Boost Software License - Version 1.0 - August 17th, 2003",
        "to any person or organization obtaining a copy of the software and accompanying "
        "documentation covered by this license",
    ),
    "Artistic": ("the Copyright Holder maintains some semblance of artistic control",),
    "MPL": (
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
        "Mozilla Public License Version 2.0",
    ),
    "GPL": (
        "You should have received a copy of the GNU General Public License",
        "GNU General Public License Version 2, June 1991",
        "GNU General Public License Version 3, 29 June 2007",
    ),
    "LGPL": (
        "You should have received a copy of the GNU Lesser General Public License",
        "GNU Library General Public License Version 2, June 1991",
        "GNU Lesser General Public License Version 2.1, February 1999",
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ),
    "AGPL": (
        "You should have received a copy of the GNU Affero General Public License",
        "GNU Affero General Public License Version 3, 19 November 2007",
    ),
    "GFDL": (
        "with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "released into the public domain",
        "dedicated to the public domain",
        "This work is in the public domain.",
    ),
    PROPRIETARY: (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
}

# Boilerplate that can surround a grant phrase without changing its license family.
NOTICE_PREFIXES = (
    "This work is",
    "This project is",
    "The source code is",
    "Text and images are",
    "Copyright (c) 2019 the authors.",
    "This program is free software: you can redistribute it and/or modify it",
)
NOTICE_SUFFIXES = (
    "License",
    "licence",
    "License, Version 2.0",
    "License, version 3",
    "License v1.0 or any later version",
    "4.0",
    "3.0 Unported License",
    "4.0 International License",
    "license that can be found in the LICENSE file",
    "License as published by the Free Software Foundation",
)

# Negative examples: mentions that grant no license ({} is a placeholder for a license name), and
# names that belong to no known family.
MENTIONS = (
    "The {} license is popular with developers.",
    "What is the difference between {} and other licenses?",
    "The team met at {} last year and published a report.",
    "A short history of {} was released in the spring.",
    "You need a license to fish, and all anglers have rights.",
    "The general public was not admitted, since all seats were reserved.",
    "The software is provided with source code and documentation files.",
)
OTHER_NAMES = ("Acme", "Open Font", "state", "Licensing Act", "same", "Public")


def templates() -> list[tuple[str, str]]:
    """Return a ``(family, text)`` pair for every grant phrase variant and standard notice."""
    grants = [
        (family, grant.format(f"{article}{name}"))
        for family, names in NAMES.items()
        for name in names
        for grant in GRANT_PHRASES
        for article in ("", "the ", "a ")
    ]
    return grants + [
        (family, text) for family, texts in NOTICES.items() for text in texts
    ]
