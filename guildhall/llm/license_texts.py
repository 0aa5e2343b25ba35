"""Text templates for common public licenses, labeled with their SPDX identifiers."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

from guildhall.llm import license_terms


class LicenseTemplate(NamedTuple):
    """One text variant of a license. A match must contain all of its distinguishing ``key_words``.

    ``opening`` is a prefix of the text that is enough to grant the license when the rest is omitted.
    """

    license: str
    text: str
    key_words: str = ""
    opening: str = ""


def _template_with_opening(
    spdx_id: str, opening: str, rest: str, key_words: str = ""
) -> LicenseTemplate:
    return LicenseTemplate(spdx_id, f"{opening} {rest}", key_words, opening)


# License names used in one-line notices, as (SPDX identifier, name, required keywords).
_LICENSE_NAMES = [
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0", "Mozilla 2"),
    ("EPL-2.0", "the Eclipse Public License, version 2.0", "Eclipse 2"),
    ("BSL-1.0", "the Boost Software License, Version 1.0", "Boost"),
    ("GPL-2.0", "the GNU General Public License, version 2", "GNU General 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "GNU General 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "Lesser 2"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "Lesser 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero 3"),
    ("CC0-1.0", "CC0 1.0 Universal", "CC0"),
]

# Creative Commons license elements, and the commonly used combinations and versions.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_LICENSES = list(
    product(["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"], ["3.0", "4.0"])
)


def _creative_commons_names() -> Iterator[tuple[str, str, str]]:
    for terms, version in _CC_LICENSES:
        spdx_id = f"CC-{terms}-{version}"
        full_name = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        yield spdx_id, f"CC {terms} {version}", f"CC {terms} {version}"
        yield spdx_id, f"a Creative Commons {full_name} {version}", f"{full_name} {version}"


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all copies
or substantial portions of the Software."""

_MIT_REST = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies."""

_ISC_REST = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at"""

_APACHE_REST = """http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written permission."""

_BSD_REST = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at"""

_MOZILLA_REST = """http://mozilla.org/MPL/2.0."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to
copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means."""

_UNLICENSE_REST = """In jurisdictions that recognize copyright laws, the author or authors of this software dedicate
any and all copyright interest in the software to the public domain. We make this dedication for the benefit of the
public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this software under copyright law. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR
ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR
IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more information, please refer to
https://unlicense.org."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} General Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_GNU_REST = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} General Public
License for more details. You should have received a copy of the GNU {kind} General Public License along with this
program. If not, see https://www.gnu.org/licenses."""

# GNU licenses that share the header above, as (SPDX identifier, kind, version).
_GNU_FAMILY = [
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
]

_BASE_TEMPLATES = (
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "All rights reserved", "all rights reserved"
    ),
    _template_with_opening("MIT", _MIT, _MIT_REST, "sublicense"),
    _template_with_opening("ISC", _ISC, _ISC_REST, "fee notice"),
    _template_with_opening("Apache-2.0", _APACHE, _APACHE_REST, "Apache 2"),
    _template_with_opening("BSD-2-Clause", _BSD_TWO_CLAUSES, _BSD_REST),
    _template_with_opening(
        "BSD-3-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}", _BSD_REST, "endorse"
    ),
    _template_with_opening("MPL-2.0", _MOZILLA, _MOZILLA_REST, "Mozilla 2"),
    _template_with_opening("Unlicense", _UNLICENSE, _UNLICENSE_REST, "unencumbered"),
    LicenseTemplate("Apache-2.0", license_terms.APACHE_2, "Apache"),
    LicenseTemplate("BSL-1.0", license_terms.BOOST_1, "transmit"),
    LicenseTemplate("CC0-1.0", license_terms.CC0_1, "CC0"),
    LicenseTemplate("EPL-2.0", license_terms.EPL_2, "Eclipse Secondary"),
    LicenseTemplate("MPL-2.0", license_terms.MPL_2, "Mozilla Secondary"),
    # The GNU licenses share most of their text and reference each other, so they need rarer keywords.
    LicenseTemplate("GPL-2.0", license_terms.GPL_2, "GNU interactively"),
    LicenseTemplate("GPL-3.0", license_terms.GPL_3, "GNU threatened"),
    LicenseTemplate("LGPL-2.1", license_terms.LGPL_2_1, "GNU Lesser"),
    LicenseTemplate("LGPL-3.0", license_terms.LGPL_3, "GNU Lesser"),
    *(
        _template_with_opening(
            f"{spdx_id}-or-later",
            _GNU.format(kind=kind, version=version),
            _GNU_REST.format(kind=kind),
            f"GNU {kind} {version} later",
        )
        for spdx_id, kind, version in _GNU_FAMILY
    ),
    *(
        LicenseTemplate(spdx_id, f"{verb} under {name}", key_words)
        for spdx_id, name, key_words in (*_LICENSE_NAMES, *_creative_commons_names())
        for verb in ("Licensed", "Released", "Distributed")
    ),
)

TEMPLATES = (
    *_BASE_TEMPLATES,
    *(
        LicenseTemplate(
            spdx_id, f"SPDX-License-Identifier: {spdx_id}", f"SPDX {spdx_id}"
        )
        for spdx_id in dict.fromkeys(template.license for template in _BASE_TEMPLATES)
    ),
)
