"""Licence phrases and notices to look for.

A notice without ``phrases`` must stand in a text word for word.  Of a longer one the ``phrases``
must, while the words around them may differ a little.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    label: str
    text: str
    phrases: tuple[str, ...] = ()


#: Licence names as they are mentioned in running text.
NAMES = (
    Notice("mit", "MIT License"),
    Notice("apache", "Apache License"),
    Notice("gpl", "General Public License"),
)

#: Short forms that name a licence or a version of it.
SHORT_FORMS = (
    Notice("apache-2.0", "Apache License, Version 2.0"),
    Notice("gpl-2.0", "General Public License, version 2"),
    Notice("gpl-3.0", "General Public License, version 3"),
    Notice("agpl", "Affero General Public License"),
    Notice("lgpl", "Lesser General Public License"),
    Notice("mpl", "Mozilla Public License"),
    Notice("bsd", "BSD License"),
    Notice("isc", "ISC License"),
    Notice("boost", "Boost Software License"),
    Notice("cc0", "CC0 1.0"),
    Notice("cc-by", "CC BY 4.0"),
    Notice("cc-by-nc", "CC BY-NC 4.0"),
    Notice("cc-by-nd", "CC BY-ND 4.0"),
    Notice("cc-by-sa", "CC BY-SA 4.0"),
    Notice("cc-by", "Creative Commons Attribution 4.0 International License"),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Notice("all-rights-reserved", "All rights reserved"),
)

#: Opening passages of common licences and file headers, which often do not name the licence.
PASSAGES = (
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
           " and associated documentation files (the Software), to deal in the Software without restriction,"
           " including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,"
           " and/or sell copies of the Software",
           ("free of charge to any person obtaining a copy", "to deal in the Software without restriction")),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without"
           " fee is hereby granted, provided that the above copyright notice and this permission notice appear in"
           " all copies", ("with or without fee is hereby granted", "this permission notice appear in all copies")),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"
           " provided that the following conditions are met: Redistributions of source code must retain the above"
           " copyright notice, this list of conditions and the following disclaimer",
           ("use in source and binary forms with or without modification", "provided that the following conditions")),
    Notice("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the"
           " License at http://www.apache.org/licenses/LICENSE-2.0",
           ("except in compliance with the License", "www.apache.org licenses")),
    Notice("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as"
           " published by the Free Software Foundation, either version 3 of the License, or (at your option) any"
           " later version", ("under the terms of the GNU General Public License", "Free Software Foundation")),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of"
           " the MPL was not distributed with this file, You can obtain one at",
           ("Source Code Form is subject to the terms", "Mozilla Public License")),
    Notice("zlib", "This software is provided as-is, without any express or implied warranty. In no event will the"
           " authors be held liable for any damages arising from the use of this software. Permission is granted to"
           " anyone to use this software for any purpose, including commercial applications",
           ("without any express or implied warranty", "Permission is granted to anyone to use this software")),
    Notice("unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to"
           " copy, modify, publish, use, compile, sell, or distribute this software",
           ("free and unencumbered software", "into the public domain")),
)
