"""Standard text templates for common licences and licence notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence text variant and its SPDX identifier. A licence may have several templates."""

    licence: str
    family: str
    text: str


PUBLIC_DOMAIN = "public-domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
PROPRIETARY = "proprietary"

# Ordered from least to most restrictive.
FAMILIES = (PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, PROPRIETARY)

_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software. The Software is provided "as is", without warranty of any kind, express or implied,
    including but not limited to the warranties of merchantability, fitness for a particular purpose
    and noninfringement. In no event shall the authors or copyright holders be liable for any claim,
    damages or other liability, whether in an action of contract, tort or otherwise, arising from,
    out of or in connection with the Software or the use or other dealings in the Software.
"""

_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies. The software is provided "as is" and the author disclaims all warranties
    with regard to this software including all implied warranties of merchantability and fitness. In
    no event shall the author be liable for any special, direct, indirect, or consequential damages
    or any damages whatsoever resulting from loss of use, data or profits, whether in an action of
    contract, negligence or other tortious action, arising out of or in connection with the use or
    performance of this software.
"""

_BSD_TWO_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""

_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_MOZILLA_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {name} as published by the Free Software Foundation, either version {version} of the
    License, or (at your option) any later version.
"""

# Abbreviation, name and version.
_GNU_LICENCES = (
    ("GPL", "General Public License", "2"),
    ("GPL", "General Public License", "3"),
    ("LGPL", "Lesser General Public License", "2.1"),
    ("LGPL", "Lesser General Public License", "3"),
    ("AGPL", "Affero General Public License", "3"),
)

# Abbreviation, name and family.
_CREATIVE_COMMONS_LICENCES = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
)

# Notices start at "under" so they match after any verb, e.g. "licensed", "released", "available".
TEMPLATES = (
    Template("CC0-1.0", PUBLIC_DOMAIN, "CC0 1.0 Universal"),
    Template("Unlicense", PUBLIC_DOMAIN, _UNLICENSE),
    Template("MIT", PERMISSIVE, _MIT),
    Template("MIT", PERMISSIVE, "under the MIT License"),
    Template("MIT", PERMISSIVE, "under the terms of the MIT License"),
    Template("ISC", PERMISSIVE, _ISC),
    Template("ISC", PERMISSIVE, "under the ISC License"),
    Template("BSD-2-Clause", PERMISSIVE, _BSD_TWO_CLAUSES),
    Template("BSD-2-Clause", PERMISSIVE, "under the BSD 2-Clause License"),
    Template("BSD-3-Clause", PERMISSIVE, _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE),
    Template("BSD-3-Clause", PERMISSIVE, "under the BSD 3-Clause License"),
    Template("Apache-2.0", PERMISSIVE, "under the Apache License, Version 2.0"),
    Template("Apache-2.0", PERMISSIVE, "under the Apache 2.0 License"),
    Template("MPL-2.0", COPYLEFT, _MOZILLA_HEADER),
    *(
        Template(
            f"{abbrev}-{float(version)}",
            COPYLEFT,
            text.format(name=name, version=version),
        )
        for abbrev, name, version in _GNU_LICENCES
        for text in (_GNU_HEADER, "the GNU {name}, version {version}")
    ),
    *(
        Template(f"CC-{abbrev}-{version}", family, text)
        for abbrev, name, family in _CREATIVE_COMMONS_LICENCES
        for version in ("3.0", "4.0")
        for text in (
            f"under CC {abbrev} {version}",
            f"Creative Commons {name} {version}",
        )
    ),
    Template("LicenseRef-All-Rights-Reserved", PROPRIETARY, "All rights reserved."),
)
