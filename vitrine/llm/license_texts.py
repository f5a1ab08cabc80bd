"""Texts and notices by which licenses are known, by SPDX identifier."""

from __future__ import annotations

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""

_BSD_3 = _BSD_2 + """ Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this
software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to
the following restrictions"""

#: Identifier, name, version and date of the GNU licenses.
_GNU = [
    ("GPL", "General Public License", "2", "June 1991"),
    ("GPL", "General Public License", "3", "29 June 2007"),
    ("LGPL", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL", "Affero General Public License", "3", "19 November 2007"),
]

#: Conditions of the Creative Commons licenses as in their codes, and in words.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu_notices(code: str, name: str, version: str, date: str) -> list[str]:
    return [
        f"licensed under the GNU {name}, version {version}",
        f"licensed under the GNU {name} v{version}",
        f"licensed under the {code}v{version}",
        f"under the terms of the GNU {name} as published by the Free Software Foundation; either version {version} "
        "of the License, or (at your option) any later version",
        f"under the terms of the GNU {name} version {version} as published by the Free Software Foundation",
        f"GNU {name} Version {version}, {date}",
    ]


def license_templates() -> dict[str, list[str]]:
    """Each license's texts and notices. The notices of licenses that come in
    versions or with conditions follow one pattern each."""
    found = {
        "Apache-2.0": [_APACHE, "Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"],
        "MIT": [_MIT, "Released under the MIT License", "Licensed under the MIT License"],
        "ISC": [_ISC],
        "BSD-2-Clause": [_BSD_2],
        "BSD-3-Clause": [_BSD_3],
        "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0",
                    "licensed under the Mozilla Public License, version 2.0"],
        "Unlicense": [_UNLICENSE],
        "Zlib": [_ZLIB],
        "CC0-1.0": ["dedicated to the public domain under CC0 1.0", "Creative Commons CC0 1.0 Universal"],
    }
    for code, name, version, date in _GNU:
        full = version if "." in version else f"{version}.0"
        found[f"{code}-{full}"] = _gnu_notices(code, name, version, date)
    for code, words in _CREATIVE_COMMONS.items():
        for version, area in (("2.0", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            found[f"CC-{code}-{version}"] = [
                f"Creative Commons {words} {version} {area} License", f"Creative Commons {words} {version}",
                f"CC {code} {version}"]
    for name, texts in found.items():
        texts.append(f"SPDX-License-Identifier: {name}")
    return found
