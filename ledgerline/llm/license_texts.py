"""Licence texts, headers and names to look for, by SPDX identifier and form.

The full texts of longer licences are the files in ``licenses``, without the appendix on
how to apply them."""

from __future__ import annotations

from importlib.resources import files

# Each is the wording that the licence's publisher gives, without names and years.
TEMPLATES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files (the \"Software\"), to deal in the Software without "
        "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions: The above copyright notice "
        "and this permission notice shall be included in all copies or substantial portions of the Software."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
        "in all copies."
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met: Redistributions of source code must retain the "
        "above copyright notice, this list of conditions and the following disclaimer. Redistributions in "
        "binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution."
    ),
    "Apache-2.0 (header)": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
        "in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "GPL (header)": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version"
    ),
    "MPL-2.0 (header)": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
        "the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LGPL (header)": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation; either version"
    ),
    "AGPL (header)": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation, either version"
    ),
    "EPL-2.0 (header)": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"
    ),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the "
        "authors be held liable for any damages arising from the use of this software. Permission is granted "
        "to anyone to use this software for any purpose, including commercial applications, and to alter it "
        "and redistribute it freely, subject to the following restrictions: 1. The origin of this software "
        "must not be misrepresented; you must not claim that you wrote the original software. If you use this "
        "software in a product, an acknowledgment in the product documentation would be appreciated but is "
        "not required. 2. Altered source versions must be plainly marked as such, and must not be "
        "misrepresented as being the original software. 3. This notice may not be removed or altered from any "
        "source distribution."
    ),
    "BSL-1.0": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
        "software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, "
        "display, distribute, execute, and transmit the Software, and to prepare derivative works of the "
        "Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the "
        "following: The copyright notices in the Software and this entire statement, including the above "
        "license grant, this restriction and the following disclaimer, must be included in all copies of the "
        "Software, in whole or in part, and all derivative works of the Software, unless such copies or "
        "derivative works are solely in the form of machine-executable object code generated by a source "
        "language processor."
    ),
    "BSL-1.0 (header)": (
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or "
        "copy at http://www.boost.org/LICENSE_1_0.txt)"
    ),
    "0BSD": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"
    ),
}


def full_texts() -> dict[str, str]:
    """The longer licences, by identifier."""
    found = (f for f in files("ledgerline.llm").joinpath("licenses").iterdir() if f.name.endswith(".txt"))
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in found}


# Names in notices, with the versions that may follow; "" is a name that stands alone.
FAMILIES = {
    "GPL": (("GNU General Public License", "GNU GPL", "GPL", "General Public License"), ("", "1.0", "2.0", "3.0")),
    "LGPL": (
        ("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"),
        ("", "2.0", "2.1", "3.0"),
    ),
    "AGPL": (("GNU Affero General Public License", "GNU AGPL", "AGPL"), ("", "3.0")),
    "GFDL": (("GNU Free Documentation License", "GNU FDL", "GFDL"), ("", "1.1", "1.2", "1.3")),
    "Apache": (("Apache License", "Apache Software License", "Apache"), ("", "1.0", "1.1", "2.0")),
    "MPL": (("Mozilla Public License", "MPL"), ("", "1.0", "1.1", "2.0")),
    "EPL": (("Eclipse Public License", "EPL"), ("", "1.0", "2.0")),
    "EUPL": (("European Union Public Licence", "EUPL"), ("", "1.1", "1.2")),
    "CDDL": (("Common Development and Distribution License", "CDDL"), ("", "1.0", "1.1")),
    "BSL": (("Boost Software License", "Boost License"), ("", "1.0")),
    "Artistic": (("Artistic License",), ("", "1.0", "2.0")),
    "OFL": (("SIL Open Font License", "Open Font License", "OFL"), ("", "1.0", "1.1")),
    "MIT": (("MIT License", "MIT", "Expat License", "X11 License"), ("",)),
    "ISC": (("ISC License", "ISC"), ("",)),
    "BSD": (("BSD License", "BSD", "BSD-style License"), ("",)),
    "BSD-2-Clause": (("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"), ("",)),
    "BSD-3-Clause": (
        ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License"),
        ("",),
    ),
    "Zlib": (("zlib License", "zlib/libpng License"), ("",)),
    "Unlicense": (("Unlicense",), ("",)),
    "WTFPL": (("WTFPL", "Do What The Fuck You Want To Public License"), ("",)),
    "PSF": (("Python Software Foundation License", "PSF License"), ("", "2.0")),
    "CC0": (("CC0", "Creative Commons Zero", "Creative Commons CC0"), ("", "1.0")),
}
TERMS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
for _terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
    _long = "-".join(TERMS[t] for t in _terms.split("-"))
    _spaced = _long.replace("NonCommercial", "Non-Commercial").replace("ShareAlike", "Share-Alike")
    FAMILIES[f"CC-{_terms}"] = (
        (f"CC {_terms}", f"Creative Commons {_terms}", f"Creative Commons {_long}", f"Creative Commons {_spaced}"),
        ("", "1.0", "2.0", "2.5", "3.0", "4.0"),
    )


def notice_names() -> dict[str, str]:
    """Every way to name a licence in a notice, with its identifier."""
    names = {}
    for family, (wordings, versions) in FAMILIES.items():
        for version in versions:
            forms = {version, version.removesuffix(".0")} if version else {""}
            for wording in wordings:
                for form in forms:
                    for link in (" ", " version ", " v", " v ", "v", ", Version ") if form else ("",):
                        names[wording + link + form] = f"{family}-{version}" if version else family
    return names
