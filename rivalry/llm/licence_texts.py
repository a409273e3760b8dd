"""Wording of common licence notices, by SPDX identifier.

These are the public notices that authors put on their works, and the full
licences in the folder ``licences``.  Matching ignores letter case and punctuation.
Where a notice has a field for a name, a year or an address, the wording before and
after it are notices of their own.
"""

from importlib.resources import files

WARRANTY = "without any warranty; without even the implied warranty of merchantability or fitness for a particular purpose."
GNU_HEADER = ("{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public License "
              "as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version. "
              "{0} is distributed in the hope that it will be useful, but " + WARRANTY + " See the GNU {1}General Public License for more details.")
CC_TERMS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}

LICENCE_NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
        "See the License for the specific language governing permissions and limitations under the License.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        GNU_HEADER.format("This program", "", "2"),
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        GNU_HEADER.format("This program", "", "3"),
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "LGPL": ["under the terms of the GNU Lesser General Public License"],
    "LGPL-2.1": [GNU_HEADER.format("This library", "Lesser ", "2.1")],
    "LGPL-3.0": [GNU_HEADER.format("This library", "Lesser ", "3")],
    "AGPL-3.0": [
        "under the terms of the GNU Affero General Public License",
        GNU_HEADER.format("This program", "Affero ", "3"),
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution.",
    ],
    "BSD-3-Clause": [
        "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior "
        "written permission.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "EPL-1.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
        "which accompanies this distribution, and is available at",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "has waived all copyright and related or neighboring rights to",
    ],
}

for _code, _terms in CC_TERMS.items():
    for _version, _scope in CC_VERSIONS.items():
        LICENCE_NOTICES.setdefault(f"CC-{_code}-{_version}", []).extend([
            f"licensed under a Creative Commons {_terms} {_version} {_scope} License",
            f"licensed under the Creative Commons {_terms} {_version} {_scope} License",
            f"creativecommons.org/licenses/{_code.lower()}/{_version}",
        ])

for _file in sorted(files(__package__).joinpath("licences").iterdir(), key=lambda f: f.name):
    LICENCE_NOTICES.setdefault(_file.name.removesuffix(".txt"), []).append(_file.read_text("utf-8"))
