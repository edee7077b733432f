"""License wordings as templates, with regions that may be left out or replaced.

In a template, `[[words]]` may be missing from a text and `{{n}}` stands for
any words, up to n of them; all other words are mandatory and must occur
exactly so, apart from letter case and punctuation. Each template opens with
mandatory words. A notice of one line and a whole license text are the same kind of template.
"""

from __future__ import annotations

_BSD_OPENING = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
{{1}} Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
{{1}} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
"""
_BSD_NAMES = """
{{1}} Neither the name of {{12}} nor the names of its contributors may be used to endorse or promote products derived from this software
without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY {{8}} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
"""

# Pairs of a label and a template of it.
TEMPLATES = [
    ("mit", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
        (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions:
        The above copyright notice and this permission notice [[(including the next paragraph)]] shall be included in all copies or
        substantial portions of the Software.
        [[THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.]]"""),
    ("mit", "Released under the [[terms of the]] MIT License"),
    ("isc", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies."""),
    ("bsd-2", _BSD_OPENING + _BSD_DISCLAIMER),
    ("bsd-3", _BSD_OPENING + _BSD_NAMES + _BSD_DISCLAIMER),
    ("apache-2", """
        Licensed under the Apache License, Version 2.0 [[(the "License"); you may not use this file except in compliance with the License.
        You may obtain a copy of the License at {{12}}
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.]]"""),
    ("gpl", "Licensed under the [[terms of the]] GNU General Public License [[as published by the Free Software Foundation]] [[version 2]] [[version 3]]"),
    ("lgpl", "Licensed under the [[terms of the]] GNU Lesser General Public License [[version 2.1]] [[version 3]]"),
    ("gpl", """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
        as published by the Free Software Foundation, either version {{2}} of the License, or (at your option) any later version."""),
    ("cc-by", "Licensed under [[a]] [[the]] Creative Commons Attribution [[{{1}} International]] License"),
    ("cc-by-sa", "Licensed under [[a]] [[the]] Creative Commons Attribution ShareAlike [[{{2}} International]] License"),
    ("cc-by-nc", "Licensed under [[a]] [[the]] Creative Commons Attribution NonCommercial [[{{2}} International]] License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("public-domain", "This is free and unencumbered software released into the public domain."),
]

# Phrases that name a license wherever their words stand side by side.
PHRASES = [("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc")]
