"""Templates for detecting common licences: standard notices and excerpts of the licence texts.

Licences are keyed by SPDX identifier. Matching ignores case and punctuation.
"""

from collections.abc import Iterator

_GRANT_PHRASES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)

# Licence names as they appear after a grant phrase in a notice.
_LICENSE_NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0 1.0",),
    "EPL-2.0": ("the Eclipse Public License 2.0",),
    "ISC": ("the ISC License",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License 2.0",),
}

# Title and versions of each GNU licence family.
_GNU_LICENSES = {
    "AGPL": ("GNU Affero General Public License", ("3",)),
    "GFDL": ("GNU Free Documentation License", ("1.2", "1.3")),
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
}

# Creative Commons licence elements, variants and versions.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = ("2.0", "3.0", "4.0")

_LICENSE_PASSAGES = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-3-Clause": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of"
        " conditions and the following disclaimer in the documentation and/or other materials"
        " provided with the distribution. 3. Neither the name of the copyright holder nor the"
        " names of its contributors may be used to endorse or promote products derived from this"
        " software without specific prior written permission."
    ),
    "BSD-2-Clause": (
        "other materials provided with the distribution. This software is provided by the"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies."
    ),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "Zlib": (
        "The origin of this software must not be misrepresented; you must not claim that you wrote"
        " the original software."
    ),
}


def standard_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as (SPDX identifier, template text) pairs."""
    names = [
        *(
            (spdx_id, name)
            for spdx_id, aliases in _LICENSE_NAMES.items()
            for name in aliases
        ),
        *_gnu_templates(),
        *_creative_commons_templates(),
    ]
    notices = [
        (spdx_id, f"{grant} {name}")
        for spdx_id, name in names
        for grant in _GRANT_PHRASES
    ]
    tags = [
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in sorted(dict(names))
    ]
    return [*_LICENSE_PASSAGES.items(), *_gnu_header_templates(), *notices, *tags]


def _gnu_versions() -> Iterator[tuple[str, str, str]]:
    for family, (title, versions) in _GNU_LICENSES.items():
        for version in versions:
            yield f"{family}-{float(version)}", title, version


def _gnu_templates() -> Iterator[tuple[str, str]]:
    for spdx_id, title, version in _gnu_versions():
        yield spdx_id, f"the {title}, version {version}"


def _gnu_header_templates() -> Iterator[tuple[str, str]]:
    publisher_clause = "as published by the Free Software Foundation"
    for spdx_id, title, version in _gnu_versions():
        yield spdx_id, f"the {title} {publisher_clause}, either version {version}"


def _creative_commons_templates() -> Iterator[tuple[str, str]]:
    for variant in _CC_VARIANTS:
        full_name = "-".join(_CC_ELEMENTS[element] for element in variant.split("-"))
        for version in _CC_VERSIONS:
            yield f"CC-{variant}-{version}", f"CC {variant} {version}"
            yield f"CC-{variant}-{version}", f"a Creative Commons {full_name} {version}"
