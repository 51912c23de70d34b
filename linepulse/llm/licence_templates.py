"""Default templates for licence detection, as (SPDX-style identifier, text) pairs."""

# Common phrasings of one-line licence notices.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Available under {}.",
    "This work is licensed under {}.",
    "This project is licensed under the terms of {}.",
)

# Aliases for common software licences, as used in one-line notices.
SOFTWARE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "EPL-2.0": ("the Eclipse Public License, version 2.0",),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
}

# GNU licence titles and versions, and their shared header template.
GNU_LICENCES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
    as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
    version."""

# Creative Commons licence conditions, their valid combinations, and the versions in use.
CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# Official text of the permissive licences and standard headers.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
MIT_CONDITIONS = """The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software.

    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
    THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
    AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
    CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
    IN THE SOFTWARE."""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
    DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
    PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
    CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
    DAMAGE."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
    is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at"""
MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
    the MPL was not distributed with this file, You can obtain one at"""


def default_templates() -> list[tuple[str, str]]:
    """Return full texts, standard headers and one-line notices for common software and content licences."""
    templates = [
        ("MIT", MIT_GRANT),
        ("MIT", f"{MIT_GRANT}\n\n{MIT_CONDITIONS}"),
        ("BSD-2-Clause", f"{BSD_GRANT}\n\n{BSD_DISCLAIMER}"),
        ("BSD-3-Clause", f"{BSD_GRANT}\n{BSD_THIRD_CLAUSE}\n\n{BSD_DISCLAIMER}"),
        ("BSD-3-Clause", BSD_THIRD_CLAUSE),
        ("ISC", ISC_GRANT),
        ("Apache-2.0", APACHE_HEADER),
        ("MPL-2.0", MOZILLA_HEADER),
        (
            "Unlicense",
            "This is free and unencumbered software released into the public domain.",
        ),
        ("All-Rights-Reserved", "All rights reserved."),
    ]
    aliases_by_licence = dict(SOFTWARE_NAMES)
    for licence, (title, version) in GNU_LICENCES.items():
        templates.append((licence, GNU_HEADER.format(title, version)))
        aliases_by_licence[licence] = (f"the GNU {title}, version {version}",)
    for variant in CC_VARIANTS:
        title = "-".join(CC_CONDITIONS[condition] for condition in variant.split("-"))
        for version, scope in CC_VERSIONS.items():
            full_name = f"a Creative Commons {title} {version} {scope} License"
            aliases_by_licence[f"CC-{variant}-{version}"] = (
                f"CC {variant} {version}",
                full_name,
            )
    for licence, aliases in aliases_by_licence.items():
        templates.append((licence, f"SPDX-License-Identifier: {licence}"))
        templates += [
            (licence, template.format(alias))
            for alias in aliases
            for template in NOTICE_TEMPLATES
        ]
    return templates
