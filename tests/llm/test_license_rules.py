"""Licence notices that are planted in small texts."""

from __future__ import annotations

import pytest

from forecourt.llm.license_rules import RULES, SENTENCES, Recogniser, scan_licences

APACHE = """
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify and sell copies of the Software.

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY."""

GPL_2 = """/*
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 */"""
GPL_3 = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details."""
MPL_2 = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
BSD_3 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
CC0 = """To the extent possible under law, Jane Doe has waived all copyright and
related or neighboring rights to this work."""


@pytest.mark.parametrize(("notice", "licence", "sentences"), [
    (APACHE, "Apache-2.0", 5), (MIT, "MIT", 3), (GPL_2, "GPL-2.0-or-later", 5), (GPL_3, "GPL-3.0-or-later", 4), (MPL_2, "MPL-2.0", 1),
    (BSD_3, "BSD-3-Clause", 4), (BSD_3[: BSD_3.index("3. ")], "BSD-2-Clause", 3), (CC0, "CC0-1.0", 1),
    (GPL_2[: GPL_2.index(" *\n")], "GPL-2.0-or-later", 3), (GPL_3[: GPL_3.index("#\n")], "GPL-3.0-or-later", 2),
])
def test_standard_notices(notice, licence, sentences):
    recogniser = Recogniser(SENTENCES, RULES)
    for text in (notice, f"Copyright 2020 Jane Doe\n\n{notice}\n\nint main() {{}}"):
        assert [(name, len(rule)) for name, _, rule in recogniser.licences(text)] == [(licence, sentences)]


# Openings of whole licence texts, with the later sentences that could be taken for other notices.
WHOLE = {
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted.""",
    "MIT-0": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software
without restriction, and to permit persons to whom the Software is furnished to do so.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.""",
    "BSD-4-Clause": "Copyright (c) 1999 Jane Doe. All rights reserved.\n\n" + BSD_3.replace("3. Neither", """3. All advertising materials mentioning features or use of this software
   must display the following acknowledgement:
     This product includes software developed by Jane Doe.

4. Neither"""),
    "Zlib": """This software is provided 'as-is', without any express or implied
warranty. In no event will the authors be held liable for any damages
arising from the use of this software.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:""",
    "BSL-1.0": """Boost Software License - Version 1.0 - August 17th, 2003

Permission is hereby granted, free of charge, to any person or organization
obtaining a copy of the software and accompanying documentation covered by
this license (the "Software") to use, reproduce, display, distribute,
execute, and transmit the Software, all subject to the following:""",
    "Unlicense": """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means.""",
    "GPL-3.0": f"""                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.

  Notwithstanding any other provision of this License, you have
permission to link or combine any covered work with a work licensed
under version 3 of the GNU Affero General Public License into a single
combined work, and to convey the resulting work.

{GPL_3}""",
    "Apache-2.0": f"""                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION
{APACHE}""",
    "MPL-2.0": f"Mozilla Public License Version 2.0\n==================================\n\n1. Definitions\n\n{MPL_2}",
    "CC-BY-SA-4.0": """By exercising the Licensed Rights (defined below), You accept and agree to be bound by
the terms and conditions of this Creative Commons Attribution-ShareAlike 4.0 International
Public License ("Public License").""",
}


@pytest.mark.parametrize("licence", WHOLE)
def test_whole_licences(licence):
    found = Recogniser(SENTENCES, RULES).licences(f"{WHOLE[licence]}\n\nSome other text.")
    assert [name for name, *_ in found] == [licence]


def test_names_after_a_long_link():
    text = f"Licensed under the <a href='https://example.org/{'x' * 1000}'>MIT</a> license, or shared under CC BY 4.0"
    assert [name for name, *_ in Recogniser(SENTENCES, RULES).licences(text)] == ["MIT", "CC-BY-4.0"]


@pytest.mark.parametrize(("text", "licences"), [
    ("This project is licensed under the MIT License.", ["MIT"]),
    ("This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.", ["MIT"]),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
    ("Text is available under the Creative Commons Attribution-ShareAlike License 3.0.", ["CC-BY-SA-3.0"]),
    ("Photos: shared under CC BY-NC-ND 2.0", ["CC-BY-NC-ND-2.0"]),
    ("The module is released under the terms of the GNU Lesser General Public\n# License, version 2.1 or later.", ["LGPL-2.1-or-later"]),
    ("Distributed under version 3 of the GNU Affero General Public License.", ["AGPL-3.0-only"]),
    ("It is available under the GPLv2+.", ["GPL-2.0-or-later"]),
    ("Released under the ISC licence", ["ISC"]),
    ("Released under the 3-clause BSD license.", ["BSD-3-Clause"]),
    ("Licensed under either of Apache License, Version 2.0 (LICENSE-APACHE) or the MIT license (LICENSE-MIT) at your option.", ["Apache-2.0", "MIT"]),
    ("// SPDX-License-Identifier: MIT\n#include <stdio.h>", ["MIT"]),
    ("/* SPDX-License-Identifier: GPL-2.0-only */", ["GPL-2.0-only"]),
    ("/* SPDX-License-Identifier: LGPL-3.0-or-later */", ["LGPL-3.0-or-later"]),
    ("Code is licensed under MIT\nTexts are licensed under CC BY 4.0", ["MIT", "CC-BY-4.0"]),
    (GPL_2.replace("GNU General", "GNU Lesser General").replace("version 2 ", "version 2.1 ").replace("program", "library"), ["LGPL-2.1-or-later"]),
    (GPL_3.replace("GNU General", "GNU Affero General"), ["AGPL-3.0-or-later"]),
    ("The software is not licensed under the MIT License.", []),
    ("The book was published under the MIT Press imprint, and the road lay under water.", []),
])
def test_usual_wordings(text, licences):
    assert [name for name, *_ in Recogniser(SENTENCES, RULES).licences(text)] == licences


def test_notices(documents):
    rows = [
        APACHE,
        f"def f():\n    pass\n\n{MIT}\n\nAll rights reserved.",
        "Some text.\nLicensed under CC BY-NC 4.0.\nMore text, no rights.",
        "menu | home\nReleased under the MIT License\nmenu | end",
        "This work is licensed under the GNU General Public License, version 3.",
        "We discuss the Apache License here, and why permission matters.",
        None,
        "",
        "word " * 100_000 + ". All rights reserved.",
    ]
    found = scan_licences(documents([*rows, (2, rows[2])], extra=True)).collect()
    assert sorted((r.doc_id, r.license, len(r.sentences)) for r in found) == [
        (0, "Apache-2.0", 5), (1, "MIT", 3), (1, "proprietary", 1), (2, "CC-BY-NC-4.0", 1), (2, "CC-BY-NC-4.0", 1),
        (3, "MIT", 1), (4, "GPL-3.0-only", 1), (8, "proprietary", 1),
    ]
    assert all(rows[r.doc_id][r.position :].strip() for r in found)


def test_empty_table(documents):
    assert scan_licences(documents([])).collect() == []
