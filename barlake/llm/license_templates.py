"""Built-in licence templates: the standard notices of common licences, keyed by SPDX identifier."""

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROPRIETARY = "LicenseRef-Proprietary"

# How each licence is named in a one-line notice.
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPL v3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPL v3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "Unlicense": ["the Unlicense"],
}
_NOTICE_TEMPLATES = [
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
]

# The title, version and date of each GNU licence, followed by their shared notice.
_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General Public License", "3", "19 November 2007"),
    "GPL-2.0": ("General Public License", "2", "June 1991"),
    "GPL-3.0": ("General Public License", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "29 June 2007"),
}
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""
_GNU_WARRANTY = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {} for more details."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
_BSD_THIRD_CONDITION = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

# The grant text or recommended file header of each licence.
_GRANTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
        KIND, either express or implied.""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"{_BSD_CONDITIONS} {_BSD_THIRD_CONDITION}",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    PROPRIETARY: "All rights reserved.",
}


def iter_template_texts() -> Iterator[tuple[str, str]]:
    """Yield a ``(license_id, text)`` pair for each built-in template."""
    yield from _GRANTS.items()
    for license_id, names in _LICENSE_NAMES.items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        yield from (
            (license_id, template.format(name))
            for name in names
            for template in _NOTICE_TEMPLATES
        )
    for license_id, (title, version, date) in _GNU_LICENSES.items():
        yield license_id, f"GNU {title} Version {version}, {date}"
        yield license_id, f"{_GNU_NOTICE.format(title, version)} {_GNU_WARRANTY.format(title)}"


def load_default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with ``license`` and ``text`` columns."""
    rows_json = json.dumps(
        [
            {"license": license_id, "text": text}
            for license_id, text in iter_template_texts()
        ]
    )
    return spark.tvf.inline(
        F.from_json(F.lit(rows_json), "array<struct<license: string, text: string>>")
    )
