"""Default licence names and text templates for licence scanning."""

from pathlib import Path
from typing import NamedTuple


class Template(NamedTuple):
    """A licence text, matched ignoring case and punctuation. Several may share a ``label``."""

    label: str
    name: str
    text: str


def read_templates(folder: str) -> list[Template]:
    """Read one template per file in a local folder, labelled by lowercase name without ``.txt``."""
    files = sorted(path for path in Path(folder).iterdir() if path.is_file())
    return [
        Template(
            path.name.lower().removesuffix(".txt"),
            path.name,
            path.read_text("utf-8", "replace"),
        )
        for path in files
    ]


# Licence names mapped to their labels. Every mention of these names is reported.
LICENCE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# The published texts of short licences, and the standard file headers of long ones.
_MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_ZLIB_TEXT = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software. Permission is
granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions:"""

_UNLICENSE_TEXT = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of
the {0} as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but
WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
PARTICULAR PURPOSE. See the {0} for more details."""

# Labels mapped to the full licence titles used in headers and one-line grants.
_GNU_TITLES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_LICENCE_TITLES = {
    "mit": "MIT License",
    "apache": "Apache License",
    "mpl": "Mozilla Public License",
    "gfdl": "GNU Free Documentation License",
    **_GNU_TITLES,
}

# Creative Commons licence titles by code, and the supported versions.
_CC_TITLES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Labels that are also SPDX identifiers, ignoring any version suffix.
_SPDX_IDENTIFIERS = (
    "isc",
    "bsd-2-clause",
    "bsd-3-clause",
    "zlib",
    "unlicense",
    *_LICENCE_TITLES,
)

TEMPLATES = (
    Template("mit", "MIT terms", _MIT_TEXT),
    Template("isc", "ISC terms", _ISC_TEXT),
    Template("bsd-2-clause", "BSD terms, two clauses", _BSD_TEXT),
    Template(
        "bsd-3-clause", "BSD terms, three clauses", f"{_BSD_TEXT} {_BSD_THIRD_CLAUSE}"
    ),
    Template("zlib", "zlib terms", _ZLIB_TEXT),
    Template("unlicense", "Unlicense dedication", _UNLICENSE_TEXT),
    Template("apache", "Apache header", _APACHE_NOTICE),
    Template("mpl", "Mozilla header", _MPL_NOTICE),
    *(
        Template(label, f"{title} header", _GNU_NOTICE.format(title))
        for label, title in _GNU_TITLES.items()
    ),
    *(
        Template(label, f"{title} grant", f"under the {title}")
        for label, title in _LICENCE_TITLES.items()
    ),
    *(
        Template(f"cc-{code.lower()}", phrase, phrase)
        for code, title in _CC_TITLES.items()
        for phrase in (
            f"Creative Commons {title}",
            *(f"CC {code} {version}" for version in _CC_VERSIONS),
        )
    ),
    *(
        Template(spdx_id, f"SPDX tag {spdx_id}", f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _SPDX_IDENTIFIERS
    ),
    Template("cc0", "CC0 1.0", "CC0 1.0"),
    Template("all-rights-reserved", "Reservation of rights", "All rights reserved"),
)
