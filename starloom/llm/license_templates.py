"""Standard text of common licenses and notices, keyed by SPDX identifier.

Words in square brackets distinguish similar licenses, so a match must contain all of them.
"""

# The name of each license as it appears in short notices such as "Licensed under ...".
_LICENSE_NAMES = {
    "MIT": "the [MIT] License",
    "ISC": "the [ISC] License",
    "BSD-2-Clause": "the [BSD 2]-Clause License",
    "BSD-3-Clause": "the [BSD 3]-Clause License",
    "Apache-2.0": "the [Apache] License, Version [2].0",
    "MPL-2.0": "the [Mozilla] Public License, Version [2].0",
    "GPL-2.0": "the [GNU] General Public License, version [2]",
    "GPL-3.0": "the [GNU] General Public License, version [3]",
    "LGPL-2.1": "the GNU [Lesser] General Public License, version [2.1]",
    "LGPL-3.0": "the GNU [Lesser] General Public License, version [3]",
    "AGPL-3.0": "the GNU [Affero] General Public License, version [3]",
    "CC0-1.0": "[CC0] 1.0",
    "CC-BY-4.0": "[CC BY 4].0",
    "CC-BY-SA-4.0": "[CC BY-SA 4].0",
    "CC-BY-ND-4.0": "[CC BY-ND 4].0",
    "CC-BY-NC-4.0": "[CC BY-NC 4].0",
    "CC-BY-NC-SA-4.0": "[CC BY-NC-SA 4].0",
    "CC-BY-NC-ND-4.0": "[CC BY-NC-ND 4].0",
}
_VERBS = ("Licensed", "Released", "Distributed")

_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, [provided] that the above copyright notice and this permission notice
    appear in all copies."""

_BSD_TWO_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    [endorse] or promote products derived from this software without specific prior written
    permission."""

_APACHE_HEADER = """
    Licensed under the [Apache] License, Version 2.0 (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the
    License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
    express or implied. See the License for the specific language governing permissions and
    limitations under the License."""

_MPL_HEADER = """
    This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2].0. If a
    copy of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {variant} General Public License as published by the Free Software Foundation, either
    version [{version}] of the License, or (at your option) any later version."""

_UNLICENSE = """
    This is free and [unencumbered] software released into the public domain.
    Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either
    in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
    by any means."""

TEMPLATES = (
    ("MIT", _MIT),
    ("ISC", _ISC),
    ("BSD-2-Clause", _BSD_TWO_CLAUSES),
    ("BSD-3-Clause", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE),
    ("Apache-2.0", _APACHE_HEADER),
    ("MPL-2.0", _MPL_HEADER),
    ("GPL-2.0", _GNU_HEADER.format(variant="", version="2")),
    ("GPL-3.0", _GNU_HEADER.format(variant="", version="3")),
    ("LGPL-2.1", _GNU_HEADER.format(variant="[Lesser]", version="2.1")),
    ("LGPL-3.0", _GNU_HEADER.format(variant="[Lesser]", version="3")),
    ("AGPL-3.0", _GNU_HEADER.format(variant="[Affero]", version="3")),
    ("Unlicense", _UNLICENSE),
    ("LicenseRef-All-Rights-Reserved", "[All rights reserved]"),
    *(
        (spdx, f"{verb} under {name}")
        for spdx, name in _LICENSE_NAMES.items()
        for verb in _VERBS
    ),
)
