"""Text templates for common public licenses and their notices."""

from collections.abc import Iterator
from importlib import resources
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text variant of a ``license``. It matches only if all ``required`` words, such as a version, are aligned."""

    license: str
    family: str
    text: str
    required: str = ""


_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""

_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_GRANT = """All rights reserved. Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at Unless required by applicable law or agreed
to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions
and limitations under the License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""

_ZLIB_GRANT = """This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software. Permission is granted to anyone to use
this software for any purpose, including commercial applications, and to alter it and redistribute it freely"""

_ZLIB_RESTRICTIONS = """subject to the following restrictions: The origin of this software must not be misrepresented;
you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in
the product documentation would be appreciated but is not required. Altered source versions must be plainly marked as
such, and must not be misrepresented as being the original software. This notice may not be removed or altered from
any source distribution."""

_ECLIPSE_HEADER = """This program and the accompanying materials are made available under the terms of the Eclipse
Public License"""

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License"""

# GNU licenses as (identifier, variant name, version).
_GNU_LICENSES = [
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
]
_GNU_LICENSES += [("AGPL-3.0", "Affero", "3")]

# Creative Commons licenses as (code, full name, family).
_CREATIVE_COMMONS_LICENSES = [
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
]

_NOTICE_TEMPLATES = (
    LicenseTemplate("MIT", "permissive", _MIT_GRANT),
    LicenseTemplate(
        "MIT", "permissive", "Released under the MIT License", "under MIT License"
    ),
    LicenseTemplate("ISC", "permissive", _ISC_GRANT),
    LicenseTemplate(
        "ISC", "permissive", "Released under the ISC License", "under ISC License"
    ),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_GRANT),
    LicenseTemplate(
        "BSD-2-Clause",
        "permissive",
        "Released under the BSD 2-Clause License",
        "under BSD 2-Clause",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}",
        "endorse promote",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        "Released under the BSD 3-Clause License",
        "under BSD 3-Clause",
    ),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE_HEADER, "Apache 2.0"),
    LicenseTemplate(
        "Apache-2.0",
        "permissive",
        "Licensed under the Apache License, Version 2.0",
        "under Apache 2.0",
    ),
    LicenseTemplate("MPL-2.0", "copyleft", _MOZILLA_HEADER, "Mozilla 2.0"),
    LicenseTemplate("EPL-1.0", "copyleft", f"{_ECLIPSE_HEADER} v1.0", "Eclipse v1.0"),
    LicenseTemplate("EPL-2.0", "copyleft", f"{_ECLIPSE_HEADER} 2.0", "Eclipse 2.0"),
    LicenseTemplate("Zlib", "permissive", _ZLIB_GRANT),
    LicenseTemplate(
        "BSL-1.0",
        "permissive",
        "Distributed under the Boost Software License, Version 1.0",
        "under Boost 1.0",
    ),
    LicenseTemplate("Unlicense", "public domain", _UNLICENSE, "public domain"),
    LicenseTemplate("CC0-1.0", "public domain", "CC0 1.0 Universal", "CC0"),
    LicenseTemplate("All-Rights-Reserved", "restricted", "All rights reserved"),
    *(
        LicenseTemplate(
            license,
            "copyleft",
            template.format(
                name=f"GNU {variant} General Public License", version=version
            ),
            f"GNU {variant} {version}",
        )
        for license, variant, version in _GNU_LICENSES
        for template in (_GNU_HEADER, "licensed under the {name}, version {version}")
    ),
    *(
        LicenseTemplate(
            f"CC-{code}-{version}",
            family,
            f"{prefix} {name} {version}",
            f"{name} {version}",
        )
        for code, full_name, family in _CREATIVE_COMMONS_LICENSES
        for prefix, name in (
            ("Licensed under CC", code),
            ("licensed under a Creative Commons", full_name),
        )
        for version in ("3.0", "4.0")
    ),
)

# SPDX tags, which source files use in place of a notice. GNU identifiers may specify whether later versions apply.
_SPDX_TEMPLATES = tuple(
    LicenseTemplate(license, family, f"SPDX-License-Identifier: {license}{suffix}")
    for license, family in {
        template.license: template.family for template in _NOTICE_TEMPLATES
    }.items()
    if license != "All-Rights-Reserved"
    for suffix in (("", "-only", "-or-later") if "GPL" in license else ("",))
)

# Licenses in ``license_texts`` as (identifier, family, required words that distinguish it from similar licenses).
# The AGPL repeats nearly all of GPL-3.0, including its name, but omits the preamble's patent warning ("threatened").
_BUNDLED_LICENSES = [
    ("Apache-2.0", "permissive", "Apache 2.0"),
    ("BSL-1.0", "permissive", "machine-executable"),
    ("CC-BY-SA-3.0", "copyleft", "Attribution-ShareAlike 3.0"),
    ("CC-BY-SA-4.0", "copyleft", "Attribution-ShareAlike 4.0"),
    ("CC0-1.0", "public domain", "CC0"),
    ("EPL-1.0", "copyleft", "Eclipse 1.0"),
    ("GPL-2.0", "copyleft", "GNU 2"),
    ("GPL-3.0", "copyleft", "GNU 3 threatened"),
    ("LGPL-2.1", "copyleft", "GNU Lesser 2.1"),
    ("LGPL-3.0", "copyleft", "GNU Lesser 3"),
    ("MPL-2.0", "copyleft", "Mozilla 2.0"),
    ("Unlicense", "public domain", "public domain"),
]


def _load_license_texts(license: str) -> Iterator[str]:
    """Yield the full license text and, if it has an appendix, the terms alone, since copies often omit the appendix."""
    text = (
        (resources.files(__package__) / "license_texts" / f"{license}.txt")
        .read_text(encoding="utf-8")
        .strip()
    )
    yield text
    terms, end_marker, appendix = text.partition("END OF TERMS AND CONDITIONS")
    if appendix:
        yield terms + end_marker


_FULL_TEXT_TEMPLATES = (
    LicenseTemplate("MIT", "permissive", f"{_MIT_GRANT} {_MIT_DISCLAIMER}"),
    LicenseTemplate("ISC", "permissive", f"{_ISC_GRANT} {_ISC_DISCLAIMER}", "notice"),
    LicenseTemplate("BSD-2-Clause", "permissive", f"{_BSD_GRANT} {_BSD_DISCLAIMER}"),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
        "endorse promote",
    ),
    LicenseTemplate("Zlib", "permissive", f"{_ZLIB_GRANT}, {_ZLIB_RESTRICTIONS}"),
    *(
        LicenseTemplate(license, family, text, required)
        for license, family, required in _BUNDLED_LICENSES
        for text in _load_license_texts(license)
    ),
)

TEMPLATES = _NOTICE_TEMPLATES + _SPDX_TEMPLATES + _FULL_TEXT_TEMPLATES
