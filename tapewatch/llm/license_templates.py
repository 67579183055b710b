"""Default licence texts and notices for the licence scanner, with SPDX-style ids."""

from typing import NamedTuple

# Ordered from most to least restrictive. "reserved" is last so any licence grant takes precedence.
CATEGORIES = ("restricted", "copyleft", "permissive", "public_domain", "reserved")


class Template(NamedTuple):
    license: str
    category: str
    text: str


_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}

# Licence family -> (category, versions, names used in notices).
_FAMILIES = {
    "MIT": ("permissive", [], ["the MIT License"]),
    "ISC": ("permissive", [], ["the ISC License"]),
    "Zlib": ("permissive", [], ["the zlib License"]),
    "BSD": ("permissive", [], ["the BSD License"]),
    "BSD-2-Clause": ("permissive", [], ["the BSD 2-Clause License"]),
    "BSD-3-Clause": ("permissive", [], ["the BSD 3-Clause License"]),
    "Apache": ("permissive", ["2.0"], ["the Apache License"]),
    "MPL": ("copyleft", ["1.1", "2.0"], ["the Mozilla Public License"]),
    "EPL": ("copyleft", ["1.0", "2.0"], ["the Eclipse Public License"]),
    "GPL": (
        "copyleft",
        ["2.0", "3.0"],
        ["the GNU General Public License", "the GNU GPL", "the GPL"],
    ),
    "LGPL": (
        "copyleft",
        ["2.1", "3.0"],
        ["the GNU Lesser General Public License", "the LGPL"],
    ),
    "AGPL": (
        "copyleft",
        ["3.0"],
        ["the GNU Affero General Public License", "the AGPL"],
    ),
    "GFDL": ("copyleft", ["1.2", "1.3"], ["the GNU Free Documentation License"]),
    "CC0": ("public_domain", ["1.0"], ["CC0", "Creative Commons Zero"]),
    "Unlicense": ("public_domain", [], ["the Unlicense"]),
} | {
    f"CC-{terms}": (
        category,
        ["3.0", "4.0"],
        [f"CC {terms}", f"a Creative Commons {name}"],
    )
    for terms, (category, name) in _CREATIVE_COMMONS.items()
}

_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
    {third_clause}
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""

_GNU_HEADER = """
    This {work} is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version {version} of the License, or
    (at your option) any later version."""

_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies."""

_APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0"""

_APACHE_TITLE = """
    Apache License, Version 2.0, January 2004, http://www.apache.org/licenses/
    TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"""

_MPL_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
    http://mozilla.org/MPL/2.0/."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."


def _build_notice_templates() -> list[Template]:
    """Build one-line notice templates for each licence family, unversioned and per version."""
    notices = []
    for family, (category, versions, names) in _FAMILIES.items():
        for version in ["", *versions]:
            spdx_id = f"{family}-{version}".rstrip("-")
            texts = [f"Licensed under {name} {version}" for name in names]
            texts.append(f"SPDX-License-Identifier: {spdx_id}")
            notices += [Template(spdx_id, category, text) for text in texts]
    return notices


def _build_gnu_header_templates() -> list[Template]:
    headers = []
    for family, work in [("GPL", "program"), ("LGPL", "library"), ("AGPL", "program")]:
        category, versions, names = _FAMILIES[family]
        for version in versions:
            text = _GNU_HEADER.format(work=work, name=names[0], version=version)
            headers.append(Template(f"{family}-{version}", category, text))
    return headers


TEMPLATES = (
    *_build_notice_templates(),
    *_build_gnu_header_templates(),
    Template("MIT", "permissive", _MIT),
    Template("ISC", "permissive", _ISC),
    Template("BSD-2-Clause", "permissive", _BSD.format(third_clause="")),
    Template("BSD-3-Clause", "permissive", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
    Template("Apache-2.0", "permissive", _APACHE_HEADER),
    Template("Apache-2.0", "permissive", _APACHE_TITLE),
    Template("MPL-2.0", "copyleft", _MPL_HEADER),
    Template("Unlicense", "public_domain", _UNLICENSE),
    Template("All-Rights-Reserved", "reserved", "All rights reserved."),
)
