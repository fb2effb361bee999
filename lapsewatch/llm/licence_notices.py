"""What projects write to state a licence: paragraphs by SPDX identifier, and the words that tell variants apart."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Licence:
    """``notices``: paragraphs or lines. A passage needs a word of each group in ``needs`` and none of ``bars``."""

    notices: tuple[str, ...]
    needs: tuple[tuple[str, ...], ...] = ()
    bars: tuple[str, ...] = ()


def _gnu(name: str, version: str, date: str, short: str, needs: tuple[tuple[str, ...], ...], bars: tuple[str, ...] = ()) -> Licence:
    """A licence of the GNU family, whose notices differ by name and version alone."""
    return Licence((
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published "
        f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        f"This library is free software; you can redistribute it and/or modify it under the terms of the GNU {name} version {version} "
        "as published by the Free Software Foundation.",
        f"This work is licensed under the GNU {name}, version {version}.",
        f"Released under the {short} v{version} license.",
        f"GNU {name.upper()} Version {version}, {date}"), needs, bars)


def _creative_commons(name: str, short: str, needs: tuple[tuple[str, ...], ...], bars: tuple[str, ...]) -> Licence:
    """A Creative Commons licence, version 4.0."""
    return Licence((
        f"Licensed under CC {short} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        f"This work is licensed under the Creative Commons {name} 4.0 International License. To view a copy of this license, visit "
        f"http://creativecommons.org/licenses/{short.lower()}/4.0/ or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA.",
        f"Creative Commons {name} 4.0 International Public License"), needs, bars)


_SHARE, _TRADE, _CHANGE = ("sa", "sharealike"), ("nc", "noncommercial"), ("nd", "noderivatives", "noderivs")

LICENCES = {
    "Apache-2.0": Licence((
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"), (("apache",),)),
    "MIT": Licence((
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do "
        "so, subject to the following conditions:"), (("mit", "permission"),)),
    "ISC": Licence((
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies."), (("isc", "permission"),)),
    "BSD-2-Clause": Licence((
        "Released under the BSD 2-Clause License.",
        'BSD 2-Clause "Simplified" License',
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:"), (("2", "redistribution"),)),
    "BSD-3-Clause": Licence((
        "Released under the BSD License.",
        "Released under the BSD 3-Clause License.",
        'BSD 3-Clause "New" or "Revised" License',
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission."), (("bsd", "endorse"),), ("2",)),
    "GPL-2.0": _gnu("General Public License", "2", "June 1991", "GPL", (("2", "v2", "gplv2"),), ("lesser", "lgpl", "library", "affero", "agpl")),
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007", "GPL", (("3", "v3", "gplv3"),), ("lesser", "lgpl", "affero", "agpl")),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999", "LGPL", (("lesser", "lgpl"), ("2", "v2"))),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007", "LGPL", (("lesser", "lgpl"), ("3", "v3", "lgplv3"))),
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007", "AGPL", (("affero", "agpl"),)),
    "MPL-2.0": Licence((
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "Released under the MPL 2.0 license."), (("mozilla", "mpl"),)),
    "EPL-2.0": Licence((
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at "
        "https://www.eclipse.org/legal/epl-2.0/",
        "Licensed under the Eclipse Public License, version 2.0."), (("eclipse", "epl"),)),
    "BSL-1.0": Licence((
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
        "http://www.boost.org/LICENSE_1_0.txt)",), (("boost", "bsl"),)),
    "Unlicense": Licence((
        "This is free and unencumbered software released into the public domain.",
        "Released under the Unlicense."), (("unencumbered", "unlicense"),)),
    "CC0-1.0": Licence((
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Licensed under CC0 1.0.",
        "Creative Commons CC0 1.0 Universal public domain dedication"), (("cc0", "waived"),)),
    "CC-BY-4.0": _creative_commons("Attribution", "BY", (), (*_SHARE, *_TRADE, *_CHANGE)),
    "CC-BY-SA-4.0": _creative_commons("Attribution-ShareAlike", "BY-SA", (_SHARE,), _TRADE),
    "CC-BY-ND-4.0": _creative_commons("Attribution-NoDerivatives", "BY-ND", (_CHANGE,), _TRADE),
    "CC-BY-NC-4.0": _creative_commons("Attribution-NonCommercial", "BY-NC", (_TRADE,), (*_SHARE, *_CHANGE)),
    "CC-BY-NC-SA-4.0": _creative_commons("Attribution-NonCommercial-ShareAlike", "BY-NC-SA", (_TRADE, _SHARE), ()),
    "CC-BY-NC-ND-4.0": _creative_commons("Attribution-NonCommercial-NoDerivatives", "BY-NC-ND", (_TRADE, _CHANGE), ()),
}

#: A passage that says nothing of these is no licence notice.
SIGNS = ("license", "licence", "licensed", "licenses", "unlicense", "permission", "redistribution", "domain", "waived")

#: A licence whose notice is also part of another's: the first gives way where the second is found too.
PART_OF = {"BSD-2-Clause": "BSD-3-Clause"}
