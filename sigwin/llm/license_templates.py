"""Default licence names and standard notices for the licence scan. Labels follow the SPDX identifiers."""

from typing import NamedTuple

BASE, NAME, NOTICE = "base", "name", "notice"


class LicenseTemplate(NamedTuple):
    """A reference text that identifies a licence.

    A ``notice`` may match partially, with words substituted or inserted. A ``name`` must match in full. Where these
    matches overlap, only the best is reported. A ``base`` phrase names a licence family and is always reported.
    """

    label: str
    text: str
    kind: str = NOTICE


# Phrases that name the three most common licence families.
BASE_PHRASES = {
    "mit": "MIT License",
    "apache": "Apache License",
    "gpl": "General Public License",
}

# GNU licences: label -> (title, version).
_GNU_LICENSES = {
    "gpl-2.0": ("General Public License", "2"),
    "gpl-3.0": ("General Public License", "3"),
    "lgpl-2.1": ("Lesser General Public License", "2.1"),
    "lgpl-3.0": ("Lesser General Public License", "3"),
    "agpl-3.0": ("Affero General Public License", "3"),
}

# Creative Commons licences (abbreviation -> title) and their versions.
_CREATIVE_COMMONS_LICENSES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Additional licence names, keyed by label.
_LICENSE_NAMES = {
    "all-rights-reserved": ("All rights reserved",),
    "apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "bsd-2-clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"),
    "bsd-3-clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD License"),
    "cc0-1.0": ("CC0 1.0",),
    "isc": ("ISC License",),
    "mit": ("MIT Licence",),
    "mpl-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "zlib": ("zlib License",),
}

# Standard notice text prescribed by each licence, excluding the copyright holder lines.
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
    {title} as published by the Free Software Foundation, either version {version} of the License, or (at your option)
    any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
    even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {title} for more
    details."""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED."""
NOTICES = {
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
        for the specific language governing permissions and limitations under the License.""",
    "bsd-2-clause": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "bsd-3-clause": f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
        SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
        NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
    "zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
        be held liable for any damages arising from the use of this software. Permission is granted to anyone to use
        this software for any purpose, including commercial applications, and to alter it and redistribute it freely,
        subject to the following restrictions:""",
    **{
        label: _GNU_NOTICE.format(title=title, version=version)
        for label, (title, version) in _GNU_LICENSES.items()
    },
}


def _build_license_names() -> list[tuple[str, str]]:
    names = [
        (label, name) for label, aliases in _LICENSE_NAMES.items() for name in aliases
    ]
    for label, (title, version) in _GNU_LICENSES.items():
        abbrev = label.partition("-")[0]
        variants = (
            f"{title}, version {version}",
            f"{title} v{version}",
            f"{abbrev}v{version}",
            label,
        )
        names += [(label, name) for name in variants]
    for abbrev, title in _CREATIVE_COMMONS_LICENSES.items():
        for version in _CREATIVE_COMMONS_VERSIONS:
            variants = (
                f"CC {abbrev}",
                f"Creative Commons {title}",
                f"creativecommons.org/licenses/{abbrev}/",
            )
            names += [
                (f"cc-{abbrev}-{version}", f"{name} {version}") for name in variants
            ]
    spdx_labels = sorted(
        {*NOTICES, *(label for label, _ in names)} - {"all-rights-reserved"}
    )
    return names + [
        (label, f"SPDX-License-Identifier: {label}") for label in spdx_labels
    ]


TEMPLATES = (
    *(LicenseTemplate(label, phrase, BASE) for label, phrase in BASE_PHRASES.items()),
    *(LicenseTemplate(label, name, NAME) for label, name in _build_license_names()),
    *(LicenseTemplate(label, notice) for label, notice in NOTICES.items()),
)
