"""The names and standard notices of common public licences, as published by their stewards."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a licence. A name must match word for word, and is reported even inside a notice."""

    label: str
    text: str
    is_name: bool = False


NAME_TEMPLATES = (
    LicenseTemplate("mit", "MIT License", is_name=True),
    LicenseTemplate("apache", "Apache License", is_name=True),
    LicenseTemplate("gpl", "General Public License", is_name=True),
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public
License as published by the Free Software Foundation"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

# Creative Commons licence abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# The licences whose SPDX identifier starts with their label.
_SPDX_LABELS = (
    "mit",
    "apache",
    "gpl",
    "lgpl",
    "agpl",
    "mpl",
    "isc",
    "unlicense",
    "cc0",
)

STANDARD_TEMPLATES = (
    *NAME_TEMPLATES,
    LicenseTemplate("mit", _MIT),
    LicenseTemplate("apache", _APACHE),
    LicenseTemplate("gpl", _GNU.format("")),
    LicenseTemplate("lgpl", _GNU.format("Lesser")),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("agpl", _GNU.format("Affero")),
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("bsd-2-clause", _BSD),
    LicenseTemplate("bsd-2-clause", "BSD 2-Clause"),
    LicenseTemplate("bsd-3-clause", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate("bsd-3-clause", "BSD 3-Clause"),
    LicenseTemplate("isc", _ISC),
    LicenseTemplate("mpl", _MPL),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("unlicense", _UNLICENSE),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    *(LicenseTemplate(f"cc-{terms}", f"CC {terms}") for terms in _CREATIVE_COMMONS),
    *(
        LicenseTemplate(f"cc-{terms}", f"Creative Commons {title}")
        for terms, title in _CREATIVE_COMMONS.items()
    ),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {label}")
        for label in _SPDX_LABELS
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)
