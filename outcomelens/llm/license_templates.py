"""Templates for common licenses and license notices, written in ``token_automata`` markup."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text pattern that identifies a license. ``kind`` is 'mention' (name only), 'notice' or 'text'."""

    label: str
    kind: str
    markup: str


_LICENSED_UNDER = "(licensed | licenced | released | distributed | available | published) under [the terms of] [(the | a | an)]"
_LICENSE = "(license | licence)"
_COPYRIGHT = "[copyright <holder 1-20>]"

_MIT = f"""{_COPYRIGHT} Permission is hereby granted, free of charge, to any person obtaining a copy of this
    <work 1-8> to deal in the (Software | Materials) without restriction, including without limitation the rights to
    use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the (Software | Materials), and to
    permit persons to whom the (Software is | Materials are) furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice [including the next paragraph] shall be included in all
    copies or substantial portions of the (Software | Materials).
    The (Software is | Materials are) provided "as is", without warranty of any kind"""
_ISC = f"""{_COPYRIGHT} Permission to use, copy, modify, and[/or] distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
    copies. The software is provided "as is" and <holder 1-8> disclaims all warranties"""
_BSD_CONDITIONS = f"""{_COPYRIGHT} Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met:
    <bullet 0-1> Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer.
    <bullet 0-1> Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
    the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = """<bullet 0-1> Neither the (name | names) of <holder 1-12> nor the names of (its | their)
    contributors may be used to endorse or promote products derived from this software without specific prior written
    permission."""
_BSD_DISCLAIMER = 'This software is provided [by <holder 1-12>] "as is" and any express or implied warranties'
_ZLIB = """Permission is granted to anyone to use this software for any purpose, including commercial applications,
    and to alter it and redistribute it freely, subject to the following restrictions"""
_UNLICENSE = "This is free and unencumbered software released into the public domain"

# Creative Commons license abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-(ShareAlike | Share Alike)",
    "by-nd": "Attribution-(NoDerivatives | NoDerivs)",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-(ShareAlike | Share Alike)",
    "by-nc-nd": "Attribution-NonCommercial-(NoDerivatives | NoDerivs)",
}
# (label, name, version) for each GNU license.
_GNU = (
    ("gpl-2.0", "General", "(version 2 | v2) [0]"),
    ("gpl-3.0", "General", "(version 3 | v3) [0]"),
    ("lgpl-2.1", "Lesser General", "(version 2.1 | v2.1)"),
    ("lgpl-3.0", "Lesser General", "(version 3 | v3) [0]"),
    ("agpl-3.0", "Affero General", "(version 3 | v3) [0]"),
)
_PUBLIC_LICENSE = (
    f"Public {_LICENSE} [as published by the Free Software Foundation] [either]"
)

MENTIONS = (
    LicenseTemplate("gpl", "mention", "GNU General Public License"),
    LicenseTemplate("apache", "mention", "Apache License"),
    LicenseTemplate("cc-by", "mention", "CC BY"),
    LicenseTemplate("mit", "mention", "MIT License"),
)
NOTICES = (
    LicenseTemplate(
        "apache-2.0",
        "notice",
        f"{_LICENSED_UNDER} Apache [{_LICENSE}] ([version] 2.0 | v2 [0])",
    ),
    LicenseTemplate("mit", "notice", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    LicenseTemplate(
        "mpl-2.0",
        "notice",
        f"({_LICENSED_UNDER} | subject to the terms of the) Mozilla Public {_LICENSE} [(v | version)] 2.0",
    ),
    *(
        LicenseTemplate(
            label,
            "notice",
            f"under [the terms of] the GNU {name} {_PUBLIC_LICENSE} {version}",
        )
        for label, name, version in _GNU
    ),
    *(
        LicenseTemplate(
            f"cc-{short}-{version}",
            "notice",
            f"{_LICENSED_UNDER} (CC {short} | Creative Commons {long}) {version}",
        )
        for short, long in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    ),
    LicenseTemplate(
        "cc0-1.0", "notice", f"{_LICENSED_UNDER} [Creative Commons] CC0 [1.0]"
    ),
    LicenseTemplate(
        "all-rights-reserved", "notice", f"{_COPYRIGHT} All rights reserved"
    ),
)
TEXTS = (
    LicenseTemplate("mit", "text", _MIT),
    LicenseTemplate("isc", "text", _ISC),
    LicenseTemplate("bsd-2-clause", "text", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    LicenseTemplate(
        "bsd-3-clause",
        "text",
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    LicenseTemplate("zlib", "text", _ZLIB),
    LicenseTemplate("unlicense", "text", _UNLICENSE),
)
TEMPLATES = MENTIONS + NOTICES + TEXTS
