"""Templates for common licenses by SPDX identifier: notices, file headers and full texts."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a license. ``naming`` is a required phrase that must match verbatim."""

    license: str
    text: str
    naming: str = ""


# Most licensed files also contain this notice, so it is only a fallback when nothing else matches.
ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"

# GNU licenses by SPDX identifier, as (family, version, date in the title).
_GNU_LICENSES = {
    "GPL-1.0": ("General Public", "1", "February 1989"),
    "GPL-2.0": ("General Public", "2", "June 1991"),
    "GPL-3.0": ("General Public", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General Public", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General Public", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General Public", "3", "19 November 2007"),
    "GFDL-1.2": ("Free Documentation", "1.2", "November 2002"),
    "GFDL-1.3": ("Free Documentation", "1.3", "3 November 2008"),
}
# The Creative Commons conditions, their combinations, and the edition of each version.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = "BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"
_CC_EDITIONS = {"3.0": "Unported", "4.0": "International"}

# Prefixes and license names that are combined into one-line notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
)
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-1.1": ["the Mozilla Public License, version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "EPL-2.0": [
        "the Eclipse Public License, version 2.0",
        "the Eclipse Public License 2.0",
    ],
    "CC0-1.0": ["CC0 1.0"],
    **{
        license_id: ["the GNU {} License, version {}".format(*metadata)]
        for license_id, metadata in _GNU_LICENSES.items()
    },
    **{
        f"CC-{variant}-{version}": [
            f"CC {variant} {version}",
            f"a Creative Commons {'-'.join(map(_CC_TERMS.get, variant.split('-')))} {version}"
            f" {edition} License",
        ]
        for variant in _CC_VARIANTS
        for version, edition in _CC_EDITIONS.items()
    },
}
# Opening lines of the long license texts.
_LICENSE_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "Artistic-1.0": "Artistic License. Preamble. The intent of this document is to state",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
    "MPL-1.1": "Mozilla Public License Version 1.1. 1. Definitions",
    "MPL-2.0": "Mozilla Public License Version 2.0. 1. Definitions",
    **{
        license_id: "GNU {} License Version {}, {}".format(*metadata)
        for license_id, metadata in _GNU_LICENSES.items()
    },
}

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""
_MIT_TERMS = """
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear in
all copies.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_BSD_ADVERTISING = """
All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_GRANT = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_APACHE_TERMS = """
http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_GNU_REQUIRED_PHRASE = (
    "GNU {} License as published by the Free Software Foundation, either version {}"
)
_GNU_GRANT = f"""
This program is free software: you can redistribute it and/or modify it under the terms of the
{_GNU_REQUIRED_PHRASE} of the License, or (at your option) any later version.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_SPDX_TAGS = [
    (license_id, f"SPDX-License-Identifier: {license_id}{suffix}")
    for license_id in _LICENSE_NAMES
    for suffix in (("", "-only", "-or-later") if license_id in _GNU_LICENSES else ("",))
]

TEMPLATES = (
    *(
        LicenseTemplate(
            license_id,
            f"{prefix} {name}.",
            name.removeprefix("the ").removeprefix("a "),
        )
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        LicenseTemplate(license_id, text, text)
        for license_id, text in (*_SPDX_TAGS, *_LICENSE_TITLES.items())
    ),
    *(
        LicenseTemplate(
            license_id,
            _GNU_GRANT.format(*metadata),
            _GNU_REQUIRED_PHRASE.format(*metadata),
        )
        for license_id, metadata in _GNU_LICENSES.items()
        if "GPL" in license_id
    ),
    LicenseTemplate("MIT", _MIT_GRANT),
    LicenseTemplate("MIT", _MIT_GRANT + _MIT_TERMS),
    LicenseTemplate("ISC", _ISC_GRANT, "provided that"),
    LicenseTemplate("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    LicenseTemplate(
        "BSD-3-Clause",
        _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
        "or promote",
    ),
    LicenseTemplate(
        "BSD-4-Clause",
        _BSD_CONDITIONS + _BSD_ADVERTISING + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
        "advertising materials",
    ),
    LicenseTemplate("Apache-2.0", _APACHE_GRANT, "Apache License, Version 2.0"),
    LicenseTemplate(
        "Apache-2.0", _APACHE_GRANT + _APACHE_TERMS, "Apache License, Version 2.0"
    ),
    LicenseTemplate("MPL-2.0", _MPL_HEADER, "Mozilla Public License, v. 2.0"),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "public domain",
    ),
    LicenseTemplate(ALL_RIGHTS_RESERVED_ID, "All rights reserved."),
)
