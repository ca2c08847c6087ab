"""Default templates for license scanning.

A template consists of a license's SPDX identifier, a text, and a required phrase within that text:
either the license name and version, or the clause that distinguishes it from similar licenses.
"""

import json
import re
from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# GNU license names, versions and dates, as they appear in the license titles.
_GNU = {
    "AGPL-1.0": ("Affero General Public License", "1", "March 2002"),
    "AGPL-3.0": ("Affero General Public License", "3", "19 November 2007"),
    "GFDL-1.1": ("Free Documentation License", "1.1", "March 2000"),
    "GFDL-1.2": ("Free Documentation License", "1.2", "November 2002"),
    "GFDL-1.3": ("Free Documentation License", "1.3", "3 November 2008"),
    "GPL-1.0": ("General Public License", "1", "February 1989"),
    "GPL-2.0": ("General Public License", "2", "June 1991"),
    "GPL-3.0": ("General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "29 June 2007"),
}

# Creative Commons license types, versions, and the spelling variants of each term.
_CC_KINDS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_CC_TERMS = {
    "BY": ["Attribution"],
    "NC": ["NonCommercial"],
    "ND": ["NoDerivatives", "NoDerivs", "No Derivative Works"],
    "SA": ["ShareAlike", "Share Alike"],
}

# Other licenses' names, with their version if they have one.
_LICENSE_NAMES = {
    "Apache-2.0": ("Apache License", "2.0"),
    "Artistic-2.0": ("Artistic License", "2.0"),
    "BSD-2-Clause": ("2-Clause BSD License", None),
    "BSD-3-Clause": ("3-Clause BSD License", None),
    "BSL-1.0": ("Boost Software License", "1.0"),
    "CC0-1.0": ("Creative Commons Zero", None),
    "EPL-1.0": ("Eclipse Public License", "1.0"),
    "EPL-2.0": ("Eclipse Public License", "2.0"),
    "ISC": ("ISC License", None),
    "MIT": ("MIT License", None),
    "MIT-0": ("MIT No Attribution License", None),
    "MPL-1.1": ("Mozilla Public License", "1.1"),
    "MPL-2.0": ("Mozilla Public License", "2.0"),
    "Unlicense": ("Unlicense", None),
    "Zlib": ("zlib License", None),
}

# Phrases that precede a license name and a bare identifier, respectively.
_LEAD_IN_PHRASES = ("under", "under a", "under the", "terms of the")
_VERBS = ("licensed under", "released under", "distributed under", "available under")

_COLUMNS = ("license", "text", "required")

# The standard wording of the licenses themselves. Square brackets mark the required phrase.
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. 2.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the [GNU {} as published by the Free Software Foundation, either version {}] of the
License, or (at your option) any later version."""
_NOTICE_TEXTS = [
    ("Apache-2.0", "[Apache License Version 2.0, January 2004]"),
    (
        "Apache-2.0",
        """Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License""",
    ),
    (
        "Artistic-1.0-Perl",
        """The intent of this document is to state the conditions under which a Package may be
        copied, such that the Copyright Holder maintains [some semblance of artistic control]""",
    ),
    ("BSD-2-Clause", _BSD),
    (
        "BSD-3-Clause",
        f"""{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors may
        be used [to endorse or promote products] derived from this software without specific prior
        written permission.""",
    ),
    ("CC0-1.0", "[CC0 1.0 Universal]"),
    ("CC0-1.0", "[creativecommons.org/publicdomain/zero/1.0]"),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose [with or
        without fee] is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    ("LicenseRef-All-Rights-Reserved", "[All rights reserved]"),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, [subject to the following conditions]""",
    ),
    ("MPL-1.1", "[Mozilla Public License Version 1.1 1. Definitions]"),
    ("MPL-2.0", "[Mozilla Public License Version 2.0 1. Definitions]"),
    (
        "Unlicense",
        "This is [free and unencumbered software] released into the public domain.",
    ),
]


def common_notices() -> list[tuple[str, str, str]]:
    """Return the ``license``, ``text`` and ``required`` phrase of each built-in template."""
    gnu = [
        (spdx, _GNU_NOTICE.format(name, version))
        for spdx, (name, version, _) in _GNU.items()
    ]
    notices = [
        (
            spdx,
            text.replace("[", "").replace("]", ""),
            text.partition("[")[2].partition("]")[0],
        )
        for spdx, text in [*_NOTICE_TEXTS, *gnu]
    ]
    statements = dict.fromkeys(
        (spdx, text, text) for spdx, text in _license_statements()
    )
    return [
        *notices,
        *(row for row in statements if len(re.findall(r"\w+", row[1])) > 2),
    ]


def common_templates(spark: SparkSession) -> DataFrame:
    """Return ``common_notices`` as a DataFrame."""
    rows = F.explode(
        F.from_json(F.lit(json.dumps(common_notices())), "array<array<string>>")
    )
    columns = (F.col("row")[i].alias(name) for i, name in enumerate(_COLUMNS))
    return spark.range(0, 1, numPartitions=1).select(rows.alias("row")).select(*columns)


def _license_statements() -> Iterator[tuple[str, str]]:
    """Yield (SPDX identifier, text) for one-line license statements. Every word is required."""
    names = {
        spdx: _versioned_names(name, version)
        for spdx, (name, version) in _LICENSE_NAMES.items()
    }
    for spdx, (name, version, date) in _GNU.items():
        short_name = spdx.partition("-")[0]
        full_name = f"GNU {name}"
        name_with_publisher = (
            f"{full_name} as published by the Free Software Foundation"
        )
        variants = (full_name, name_with_publisher, f"GNU {short_name}", short_name)
        names[spdx] = [
            text for variant in variants for text in _versioned_names(variant, version)
        ]
        names[spdx] += [f"{short_name}v{version}", f"GNU {short_name}v{version}"]
        yield spdx, f"{full_name} Version {version}, {date}"
    for kind, version in product(_CC_KINDS, _CC_VERSIONS):
        spdx, spellings = f"CC-{kind}-{version}", product(
            *map(_CC_TERMS.get, kind.split("-"))
        )
        names[spdx] = [
            f"Creative Commons {'-'.join(terms)} {version}" for terms in spellings
        ]
        yield spdx, f"creativecommons.org/licenses/{kind}/{version}"
    for spdx, aliases in names.items():
        yield from (
            (spdx, f"{prefix} {name}")
            for prefix, name in product(_LEAD_IN_PHRASES, aliases)
        )
        yield from (
            (spdx, f"{prefix} {spdx}")
            for prefix in ("SPDX-License-Identifier:", *_VERBS)
        )
        yield from ((spdx, f"{prefix} {spdx} license") for prefix in _LEAD_IN_PHRASES)


def _versioned_names(name: str, version: str | None) -> list[str]:
    if version is None:
        return [name]
    return [
        f"{name}{separator}{version}" for separator in (", version ", " v", " v. ", " ")
    ]
