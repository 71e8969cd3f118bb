"""Default licence texts and notices for the licence scanner."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for `license`. `keys` are key phrases from it; if `needs_key` is set, a match must contain one."""

    license: str
    category: str
    text: str
    keys: tuple[str, ...]
    needs_key: bool = False


# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)

# Licence texts and standard headers, as published by the licence stewards.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but
is not required. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software. This notice may not be removed or altered from any source distribution."""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the
Free Software Foundation, either version {version} of the License"""

_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# These SPDX identifiers are ambiguous on their own, so they only match after an SPDX-License-Identifier tag.
_SPDX_IDS_BY_CATEGORY = {
    "public-domain": "Unlicense PDDL-1.0",
    "permissive": "0BSD Apache-2.0 Artistic-2.0 BSL-1.0 ISC MIT MIT-0 ODC-By-1.0 PSF-2.0 Zlib",
    "copyleft": "CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 GFDL-1.3 MPL-2.0 ODbL-1.0",
}

_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no-derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non-commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non-commercial"),
)


def _build_notice_template(license: str, category: str, name: str) -> LicenseTemplate:
    """Build a template for a one-line notice that must contain the licence name verbatim."""
    return LicenseTemplate(license, category, name, (name,), needs_key=True)


_BSD_KEY_PHRASES = (
    "source and binary forms",
    "Redistributions of source code",
    "Redistributions in binary form",
)

TEMPLATES = (
    LicenseTemplate(
        "MIT",
        "permissive",
        _MIT,
        ("hereby granted, free", "associated documentation", "substantial portions"),
    ),
    LicenseTemplate(
        "ISC",
        "permissive",
        _ISC,
        ("with or without fee", "notice appear in all copies"),
    ),
    LicenseTemplate(
        "BSD-2-Clause",
        "permissive",
        f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
        _BSD_KEY_PHRASES,
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
        _BSD_KEY_PHRASES,
    ),
    LicenseTemplate(
        "Apache-2.0", "permissive", _APACHE, ("Apache License", "apache.org/licenses")
    ),
    LicenseTemplate(
        "Zlib",
        "permissive",
        _ZLIB,
        ("granted to anyone to use", "not be misrepresented"),
    ),
    LicenseTemplate(
        "MPL-2.0", "copyleft", _MOZILLA, ("Mozilla Public License, v. 2.0",)
    ),
    LicenseTemplate(
        "Unlicense", "public-domain", _UNLICENSE, ("unencumbered software",)
    ),
    _build_notice_template("MIT", "permissive", "MIT License"),
    _build_notice_template("ISC", "permissive", "ISC License"),
    _build_notice_template("BSD-2-Clause", "permissive", "BSD 2-Clause"),
    _build_notice_template("BSD-3-Clause", "permissive", "BSD 3-Clause"),
    _build_notice_template("Apache-2.0", "permissive", "Apache License, Version 2.0"),
    _build_notice_template(
        "MPL-2.0", "copyleft", "Mozilla Public License, Version 2.0"
    ),
    _build_notice_template("CC0-1.0", "public-domain", "CC0 1.0"),
    _build_notice_template(
        "CC0-1.0", "public-domain", "creativecommons.org/publicdomain/zero/1.0"
    ),
    _build_notice_template("All-Rights-Reserved", "proprietary", "All rights reserved"),
    *(
        _build_notice_template(license, category, f"SPDX-License-Identifier: {license}")
        for category, licenses in _SPDX_IDS_BY_CATEGORY.items()
        for license in licenses.split()
    ),
    *(
        template
        for license, name, version in _GNU_LICENSES
        for template in (
            LicenseTemplate(
                license, "copyleft", _GNU.format(name=name, version=version), (name,)
            ),
            _build_notice_template(license, "copyleft", f"{name}, version {version}"),
            _build_notice_template(license, "copyleft", license),
        )
    ),
    *(
        _build_notice_template(f"CC-{terms}-{version}", category, f"{name} {version}")
        for terms, full_name, category in _CREATIVE_COMMONS
        for name in (
            f"CC {terms}",
            f"Creative Commons {full_name}",
            f"creativecommons.org/licenses/{terms}",
        )
        for version in ("2.0", "3.0", "4.0")
    ),
)
