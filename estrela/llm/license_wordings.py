"""How licences are named, and their standard notices and short texts.

Every licence has an SPDX identifier.  ``NAMES`` are patterns for what tells
licences apart, the name with its version; they run on lower-cased text.
"""

from __future__ import annotations

import re
from collections.abc import Callable

_GAP = r"[\W_]{1,40}"  # also spans line ends and comment marks
_LICENSE = r"licen[sc]e"
_VERSION = r"[\W_]{0,40}(?:(?:version|ver|v)[\W_]{0,3})?"
_END = r"(?![.-]?\d)(?![^\W_])"

_CC_KINDS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
_CC_WORDS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
_VERSIONED = {  # identifier, full name, short name, versions
    "Apache": ("Apache License", "Apache", ("2.0",)),
    "GPL": ("GNU General Public License", "GPL", ("1.0", "2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", "LGPL", ("2.0", "2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", "AGPL", ("1.0", "3.0")),
    "GFDL": ("GNU Free Documentation License", "GFDL", ("1.1", "1.2", "1.3")),
    "MPL": ("Mozilla Public License", "MPL", ("1.0", "1.1", "2.0")),
    "EPL": ("Eclipse Public License", "EPL", ("1.0", "2.0")),
    "EUPL": ("European Union Public Licence", "EUPL", ("1.0", "1.1", "1.2")),
    "CDDL": ("Common Development and Distribution License", "CDDL", ("1.0", "1.1")),
    "BSL": ("Boost Software License", "Boost", ("1.0",)),
    "Artistic": ("Artistic License", "Artistic", ("1.0", "2.0")),
    "OFL": ("SIL Open Font License", "OFL", ("1.0", "1.1")),
    "ODbL": ("Open Database License", "ODbL", ("1.0",)),
}
_UNVERSIONED = {
    "MIT": "MIT License", "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License",
    "BSD-4-Clause": "BSD 4-Clause License", "0BSD": "Zero-Clause BSD License", "ISC": "ISC License",
    "Zlib": "zlib License", "Unlicense": "Unlicense", "WTFPL": "WTFPL",
}


def _notices() -> dict[str, str]:
    found = {name: f"Released under the {title}.\nLicensed under the {title}." for name, title in _UNVERSIONED.items()}
    for short, (title, brief, versions) in _VERSIONED.items():
        for version in versions:
            found[f"{short}-{version}"] = (
                f"This work is licensed under the {title}, version {version}.\n"
                f"This file is subject to the terms of the {title}, v. {version}.\nReleased under {brief} {version}.")
            if short in ("GPL", "LGPL", "AGPL"):
                found[f"{short}-{version}"] += (
                    f"\nYou can redistribute it and/or modify it under the terms of the {title} as published by the "
                    f"Free Software Foundation; either version {version.removesuffix('.0')} of the License, or (at your "
                    "option) any later version.")
    for kind in _CC_KINDS:
        words = "-".join(_CC_WORDS[part] for part in kind.split("-"))
        for version in _CC_VERSIONS:
            found[f"CC-{kind}-{version}"] = (
                f"Licensed under CC {kind} {version}.\nThis work is licensed under a Creative Commons {words} {version} "
                f"International License.\nLicensed under http://creativecommons.org/licenses/{kind.lower()}/{version}/")
    found["CC0-1.0"] = ("Dedicated to the public domain under CC0 1.0.\nReleased under the Creative Commons Zero 1.0 "
                        "Universal license.\nLicensed under http://creativecommons.org/publicdomain/zero/1.0/")
    return found


TEMPLATES = _notices()
SPDX_IDS = {name.lower(): name for name in TEMPLATES}


def _versioned(short: str) -> Callable[[re.Match], str | None]:
    return lambda match: SPDX_IDS.get(f"{short}-{match['v']}{'' if '.' in match['v'] else '.0'}".lower())


def _gnu(match: re.Match) -> str | None:
    kind = {"l": "L", "a": "A"}.get((match["kind"] or " ")[0], "")
    return SPDX_IDS.get(f"{kind}GPL-{match['v']}{'' if '.' in match['v'] else '.0'}".lower())


def _bsd(match: re.Match) -> str | None:
    number = match["n"] or match["m"] or {"new": "3", "mod": "3", "rev": "3", "sim": "2", "fre": "2", "ori": "4"}.get(
        (match["word"] or "")[:3])
    number = {"two": "2", "three": "3", "four": "4", "zero": "0"}.get(number, number)
    return "0BSD" if number == "0" else f"BSD-{number}-Clause" if number else None


def _creative_commons(match: re.Match) -> str | None:
    parts = re.sub(r"[\W_]", "", match["kind"])
    kind = "".join(tag for tag, words in (("-NC", ("nc", "noncommercial")), ("-SA", ("sa", "sharealike")),
                                          ("-ND", ("nd", "noderiv"))) if any(word in parts for word in words))
    return SPDX_IDS.get(f"cc-by{kind}-{match['v']}".lower())


_NUMBER = r"(?P<v>\d(?:\.\d)?)" + _END
_GNU_KIND = rf"(?P<kind>lesser{_GAP}|library{_GAP}|affero{_GAP})?"
_GNU_NAME = rf"{_GNU_KIND}general{_GAP}public{_GAP}{_LICENSE}"
_CLAUSES = "[0234]|two|three|four|zero"
_CC_OPTIONS = (rf"(?P<kind>(?:[\W_]{{1,3}}(?:non[\W_]?commercial|share[\W_]?alike|no[\W_]?deriv(?:ative)?(?:s|{_GAP}works)?"
               r"|nc|sa|nd)(?![^\W_]))*)")
_CC_FILL = (rf"(?:{_GAP}(?:international|unported|generic|public|{_LICENSE}|\(?cc[ -]by[a-z-]*\)?)(?![^\W_]))*")

# Pattern and what it names; a pattern may also name None: something else that is called nearly the same.
NAMES: list[tuple[re.Pattern, Callable[[re.Match], str | None]]] = [(re.compile(pattern), name) for pattern, name in (
    (rf"\bapache(?:{_GAP}software)?(?:{_GAP}public)?(?:{_GAP}{_LICENSE})?{_VERSION}{_NUMBER}", _versioned("Apache")),
    (rf"\b(?:gnu{_GAP})?{_GNU_NAME}(?:{_GAP}[al]?gpl(?![^\W_]))?"
     rf"(?:{_GAP}as{_GAP}published{_GAP}by{_GAP}the{_GAP}free{_GAP}software{_GAP}foundation)?(?:{_GAP}either)?"
     rf"{_VERSION}{_NUMBER}", _gnu),
    (rf"\b(?:version|v)[\W_]{{0,3}}(?P<v>\d(?:\.\d)?)(?:{_GAP}or{_GAP}(?:any{_GAP})?later)?{_GAP}of{_GAP}the{_GAP}"
     rf"(?:gnu{_GAP})?{_GNU_NAME}(?![^\W_])", _gnu),
    (rf"\b(?:gnu{_GAP})?(?P<kind>[al])?gpl{_VERSION}{_NUMBER}", _gnu),
    (rf"\b(?:free{_GAP}documentation{_GAP}{_LICENSE}|gfdl){_VERSION}{_NUMBER}", _versioned("GFDL")),
    (rf"\b(?:mozilla{_GAP}public{_GAP}{_LICENSE}|mpl){_VERSION}{_NUMBER}", _versioned("MPL")),
    (rf"\b(?:eclipse{_GAP}public{_GAP}{_LICENSE}|epl){_VERSION}{_NUMBER}", _versioned("EPL")),
    (rf"\b(?:european{_GAP}union{_GAP}public{_GAP}{_LICENSE}|eupl){_VERSION}{_NUMBER}", _versioned("EUPL")),
    (rf"\b(?:common{_GAP}development{_GAP}and{_GAP}distribution{_GAP}{_LICENSE}|cddl){_VERSION}{_NUMBER}", _versioned("CDDL")),
    (rf"\bboost(?:{_GAP}software)?(?:{_GAP}{_LICENSE})?{_VERSION}{_NUMBER}", _versioned("BSL")),
    (rf"\bartistic(?:{_GAP}{_LICENSE})?{_VERSION}{_NUMBER}", _versioned("Artistic")),
    (rf"\b(?:open{_GAP}font{_GAP}{_LICENSE}|ofl){_VERSION}{_NUMBER}", _versioned("OFL")),
    (rf"\b(?:open{_GAP}database{_GAP}{_LICENSE}|odbl)(?:{_GAP}odbl)?{_VERSION}{_NUMBER}", _versioned("ODbL")),
    (rf"\b(?:mit|expat)(?:{_GAP}{_LICENSE}(?![^\W_])|(?=[\s-]*(?:[.,;)\n]|$|(?:and|or|licen[sc]ed)\b)))", lambda match: "MIT"),
    (rf"\b(?:(?P<word>new|modified|revised|simplified|freebsd|original){_GAP})?(?:(?P<n>{_CLAUSES})[\W_]?clause{_GAP})?"
     rf"bsd(?:[\W_]{{1,3}}(?P<m>{_CLAUSES})[\W_]?clause)?(?:{_GAP}{_LICENSE})?(?![^\W_])", _bsd),
    (r"\b0bsd\b", lambda match: "0BSD"),
    (rf"\bisc{_GAP}{_LICENSE}\b", lambda match: "ISC"),
    (rf"\bzlib(?:/libpng)?{_GAP}{_LICENSE}\b", lambda match: "Zlib"),
    (r"\bunlicense\b", lambda match: "Unlicense"),
    (r"\bwtfpl\b", lambda match: "WTFPL"),
    (rf"\b(?:cc[\W_]{{1,3}}by|creative{_GAP}commons{_GAP}attribution){_CC_OPTIONS}{_CC_FILL}{_VERSION}"
     rf"(?P<v>\d\.\d){_END}", _creative_commons),
    (rf"\bcreativecommons\.org/licenses/by(?P<kind>[a-z-]*)/(?P<v>\d\.\d)", _creative_commons),
    (rf"\b(?:cc0|creative{_GAP}commons{_GAP}(?:zero|0))(?:{_VERSION}1(?:\.0)?{_END})?(?![^\W_])"
     r"|\bcreativecommons\.org/publicdomain/zero/1\.0", lambda match: "CC0-1.0"),
)]

_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ADVERTISING = """ 3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization."""
_BSD_NAME = """ Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_END = """ THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ISC_START = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_END = """ THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF
ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
OTHER DEALINGS IN THE SOFTWARE.""",
    "BSD-2-Clause": _BSD_START + _BSD_END,
    "BSD-3-Clause": _BSD_START + _BSD_NAME + _BSD_END,
    "BSD-4-Clause": _BSD_START + _BSD_ADVERTISING + _BSD_NAME + _BSD_END,
    "ISC": _ISC_START + ", provided that the above copyright notice and this permission notice appear in all copies." + _ISC_END,
    "0BSD": _ISC_START + "." + _ISC_END,
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. 2. Altered
source versions must be plainly marked as such, and must not be misrepresented as being the original software. 3. This notice may
not be removed or altered from any source distribution.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.""",
}
# Clauses by which texts of nearly the same wording differ.
CLAUSES = ("any person obtaining a copy of this software", "reproduce the above copyright notice", "advertising materials",
           "endorse or promote products", "this software for any purpose with or without fee", "notice appear in all copies",
           "altered source versions", "free and unencumbered software")
