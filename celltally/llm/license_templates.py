"""Built-in license notices and short license texts, used as the scanner's default templates."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Common opening phrases of a license notice.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
)

# Matches a negated license clause in lowercase text, up to the end of the sentence or a "but" introducing what applies.
NEGATION_PATTERN = (
    r"(?:\bnot|\bnever|\bno\s+longer|n['’]t)\W+(?:(?:be|been|yet|currently)\W+)?"
    r"(?:licensed|released|distributed|available|offered)\W+under\b"
    r"(?:(?!\bbut\b|\n\s*\n)[^.;!?]|\.(?=\d)){0,120}+"
)

# Words that distinguish licenses with nearly identical text, and a license notice from a passing mention.
DISTINGUISHING_WORDS = (
    "under",
    *("apache", "bsd", "cc0", "isc", "mit", "mozilla", "mpl"),
    *("affero", "agpl", "gpl", "lesser", "lgpl", "library general"),
    *("nc", "nd", "sa", "noncommercial", "noderivatives", "sharealike"),
)

# Creative Commons 4.0 license elements: abbreviation -> full name.
CC_ELEMENTS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# GNU licenses: SPDX identifier -> (name, version, date).
GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
}

# SPDX identifier -> names used for the license in notices.
LICENSE_NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "ISC": ("the ISC License",),
    "MIT": ("the MIT License",),
    "MPL-1.1": ("the Mozilla Public License, version 1.1",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    **{
        spdx_id: (f"the {name}, version {version}",)
        for spdx_id, (name, version, _) in GNU_LICENSES.items()
    },
    **{
        f"CC-{abbreviation}-4.0": (
            f"CC {abbreviation} 4.0",
            f"a Creative Commons {full_name} 4.0 International License",
        )
        for abbreviation, full_name in CC_ELEMENTS.items()
    },
}

# Title lines of the full license texts.
LICENSE_TITLES = {
    "Apache-2.0": "Apache License, Version 2.0, January 2004",
    "CC0-1.0": "Creative Commons Legal Code: CC0 1.0 Universal",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    **{
        spdx_id: f"{name}, Version {version}, {date}"
        for spdx_id, (name, version, date) in GNU_LICENSES.items()
    },
}

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

_CC_ACCEPTANCE = """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and
    conditions of this Creative Commons {} 4.0 International Public License ("Public License")."""

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {} as
    published by the Free Software Foundation, either version {} of the License, or (at your option) any later
    version."""

# The grant paragraph or standard file header of each license.
LICENSE_PASSAGES = {
    "All-Rights-Reserved": "All rights reserved.",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_CLAUSES,
    "BSD-3-Clause": f"""{_BSD_CLAUSES}
        3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission.""",
    "CC0-1.0": """To the extent possible under law, the author(s) have dedicated all copyright and related and
        neighboring rights to this software to the public domain worldwide.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions:""",
    "MPL-1.1": """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you
        may not use this file except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    **{
        spdx_id: _GNU_NOTICE.format(name, version)
        for spdx_id, (name, version, _) in GNU_LICENSES.items()
    },
    **{
        f"CC-{abbreviation}-4.0": _CC_ACCEPTANCE.format(full_name)
        for abbreviation, full_name in CC_ELEMENTS.items()
    },
}


def _iter_templates() -> Iterator[tuple[str, str]]:
    yield from LICENSE_PASSAGES.items()
    yield from LICENSE_TITLES.items()
    for spdx_id, names in LICENSE_NAMES.items():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        yield from (
            (spdx_id, f"{prefix} {name}.")
            for prefix in NOTICE_PREFIXES
            for name in names
        )


def load_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates with columns `license` and `text`. Use `union` to add full license texts."""
    license_ids, texts = zip(*_iter_templates())
    return spark.createDataFrame(pa.table({"license": license_ids, "text": texts}))
