"""Licence families supported by the scanner, and the source text used to train the licence classifier."""

from __future__ import annotations

from typing import NamedTuple

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"


class LicenceFamily(NamedTuple):
    """A licence family's names, excerpts from its standard notices, and ambiguous abbreviations."""

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()
    abbreviations: tuple[str, ...] = ()


FAMILIES = {
    "AGPL": LicenceFamily(
        ("GNU Affero General Public License", "Affero GPL", "GNU AGPL", "AGPLv3"),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "Affero General Public License as published by the Free Software Foundation.",
            "You should have received a copy of the GNU Affero General Public License along with this program.",
        ),
        ("AGPL",),
    ),
    "Apache": LicenceFamily(
        ("Apache License", "Apache Software License", "Apache-2.0"),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
            "Each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, "
            "irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display the Work.",
        ),
        ("Apache",),
    ),
    "BSD": LicenceFamily(
        ("BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.",
        ),
        ("BSD",),
    ),
    "CC-BY": LicenceFamily(("Creative Commons Attribution",), abbreviations=("CC BY",)),
    "CC-BY-NC": LicenceFamily(
        (
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-NonCommercial-NoDerivatives",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
            "Creative Commons Attribution Non-Commercial",
        ),
        abbreviations=("CC BY-NC", "CC BY-NC-ND", "CC BY-NC-SA"),
    ),
    "CC-BY-ND": LicenceFamily(
        (
            "Creative Commons Attribution-NoDerivatives",
            "Creative Commons Attribution-NoDerivs",
        ),
        abbreviations=("CC BY-ND",),
    ),
    "CC-BY-SA": LicenceFamily(
        (
            "Creative Commons Attribution-ShareAlike",
            "Creative Commons Attribution Share-Alike",
        ),
        abbreviations=("CC BY-SA",),
    ),
    "GPL": LicenceFamily(
        ("GNU General Public License", "GNU GPL", "GPL License", "GPLv2", "GPLv3"),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation.",
            "You should have received a copy of the GNU General Public License along with this program.",
        ),
        ("GPL",),
    ),
    "HPND": LicenceFamily(
        ("Historical Permission Notice and Disclaimer",),
        (
            "Permission to use, copy, modify, distribute, and sell this software and its documentation for any purpose "
            "is hereby granted without fee.",
            "provided that the above copyright notice appear in all copies and that both that copyright notice and "
            "this permission notice appear in supporting documentation.",
        ),
        ("HPND",),
    ),
    "ISC": LicenceFamily(
        ("ISC License",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted.",
        ),
        ("ISC",),
    ),
    "LGPL": LicenceFamily(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPLv2",
            "LGPLv3",
        ),
        (
            "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
            "Lesser General Public License as published by the Free Software Foundation.",
            "You should have received a copy of the GNU Lesser General Public License along with this library.",
            "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3.",
            'As used herein, "this License" refers to version 3 of the GNU Lesser General Public License.',
            "The Free Software Foundation may publish revised and/or new versions of the GNU Lesser General Public "
            "License from time to time.",
        ),
        ("LGPL",),
    ),
    "MIT": LicenceFamily(
        ("MIT License", "Expat License", "MIT-style license"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction.',
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
        ("MIT",),
    ),
    "MPL": LicenceFamily(
        ("Mozilla Public License", "MPL-2.0", "MPL-1.1"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "The contents of this file are subject to the Mozilla Public License Version 1.1.",
        ),
        ("MPL",),
    ),
    PROPRIETARY: LicenceFamily(
        (),
        (
            "All rights reserved.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        ),
    ),
    "public-domain": LicenceFamily(
        ("CC0", "Creative Commons Zero", "Public Domain Dedication", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "The author has waived all copyright and related or neighboring rights to this work.",
        ),
    ),
    "PSF": LicenceFamily(
        ("Python Software Foundation License", "PSF License", "PSF-2.0"),
        (
            "PSF hereby grants Licensee a nonexclusive, royalty-free, world-wide license to reproduce, analyze, test, "
            "perform and/or display publicly, prepare derivative works, distribute, and otherwise use Python.",
        ),
    ),
    "Zlib": LicenceFamily(
        ("zlib License", "zlib/libpng License"),
        (
            "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
            "and to alter it and redistribute it freely.",
        ),
        ("Zlib",),
    ),
}

# Phrases that grant the licence named after them. The weak phrases also occur in non-licensing contexts.
_GRANTING_VERBS = (
    "licensed",
    "released",
    "distributed",
    "published",
    "available",
    "provided",
    "offered",
    "shared",
)
GRANT_PHRASES = (
    *(f"{verb} under" for verb in _GRANTING_VERBS),
    "under the terms of",
    "licensed as",
    "license is",
    "SPDX-License-Identifier:",
)
# Labels such as "License:" are normalised to "license is".
LICENCE_LABEL_PATTERN = r"(?i)\blicen[sc]es?[\"'*]*+\s*+[:=]"
WEAK_GRANT_PHRASES = (
    "under",
    "covered by",
    "governed by",
    "subject to",
    "comes with",
    "shared as",
    "uses",
    "see",
)
# Words allowed between a grant phrase and a licence name, or between two names.
FILLER_WORDS = (
    "the a an and or either both of terms conditions version v license licenses later only any at your option two "
    "three clause new modified revised simplified permissive open source international"
).split()
# Words that negate a grant phrase, and words allowed between the negation and the phrase.
NEGATIONS = (
    "not",
    "never",
    "no longer",
    "cannot",
    "isn't",
    "aren't",
    "wasn't",
    "neither",
    "nor",
    "formerly",
)
AUXILIARIES = (
    *_GRANTING_VERBS,
    "covered",
    "be",
    "been",
    "being",
    "yet",
    "currently",
    "made",
    "dual",
    "it",
    "fall",
)
# Phrases indicating that the following grant applies to a different work.
OTHER_WORK_PHRASES = (
    "other software that is",
    "other code that is",
    "other works that are",
    "other programs that are",
)
# A versioned Creative Commons mark counts as a grant on its own, as in a photo credit.
CC_MARK_PATTERN = r"\b(cc0|cc by(?: (?:nc|nd|sa)){0,2}) \d \d\b"

# Words that carry no licence signal as unigrams, but can as part of a bigram.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has have in is it no of on or that the they this to was we were with you".split()
)

# Sentence templates for citations, and suffixes for licence names. Shared by all families, including unknown ones.
SENTENCE_TEMPLATES = (
    "{}",
    "This work is {}.",
    "Text is {}; additional terms may apply.",
    "The package and its documentation are {}.",
    "Copyright 2020 the authors. Use of this source code is {}.",
    "This project is {} - details are in the LICENSE file.",
    "{}. All rights reserved.",
    "Unless noted otherwise, all content on this site is {}.",
    "This software is free, {}, and you may use and copy it.",
)
VERSION_SUFFIXES = (
    "",
    "",
    ", version 2",
    ", Version 2.0",
    ", version 3",
    " 3.0",
    " 4.0",
    " 4.0 International License",
)

# Sentences that mention a licence without granting it.
MENTION_TEMPLATES = (
    "The {} was written by lawyers many years ago.",
    "Critics say that the {} is hard to enforce.",
    "What is the difference between the {} and others?",
    "A court has ruled on the meaning of the {}.",
    "The {} team won the match on Saturday.",
    "Some licenses are incompatible with the {}.",
    "A talk about the history of the {} starts at noon.",
    "Many companies dislike licenses such as the {}.",
)

# Sentences that use licence vocabulary in unrelated contexts.
HARD_NEGATIVES = (
    "They studied at MIT and later got a license to practise.",
    "The Apache web server runs on BSD and on GNU systems.",
    "Mozilla released version 2.0 of the software to the general public.",
    "You need a license to drive, and a copy of it must be kept in the car.",
    "All seats are reserved, and members have the same rights.",
    "The commons were a creative place, open to the public free of charge.",
    "Permission was granted to use the library for any purpose.",
    "Send a copy by mail, and cc the author by Friday.",
    "The attribution of this work is subject to the following conditions.",
    "The program is published in the public interest by a non-commercial foundation.",
)
