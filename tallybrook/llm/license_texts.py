"""Default labelled training paragraphs for the license classifier."""

# Excerpts from the standard notices of common licenses, keyed by license family.
NOTICES = {
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the "
        "LICENSE file.",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version.",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License, or (at your option) any later version.",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or "
        "neighboring rights to this work.",
        "This work is dedicated to the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Copyright. All rights reserved.",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or "
        "by any means without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ],
}

# Each family's SPDX identifier, followed by the names used for it in prose.
LICENSE_NAMES = {
    "Apache": [
        "Apache-2.0",
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
    ],
    "BSD": ["BSD-3-Clause", "the BSD 3-Clause License", "the BSD 2-Clause License"],
    "CC-BY": [
        "CC-BY-4.0",
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC": [
        "CC-BY-NC-4.0",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND": [
        "CC-BY-ND-4.0",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA": [
        "CC-BY-SA-4.0",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "GPL": [
        "GPL-3.0-or-later",
        "the GNU General Public License, version 3",
        "the GNU GPL v2",
    ],
    "AGPL": [
        "AGPL-3.0-or-later",
        "the GNU Affero General Public License, version 3",
        "the AGPL",
    ],
    "LGPL": [
        "LGPL-2.1-or-later",
        "the GNU Lesser General Public License, version 3",
        "the LGPL",
    ],
    "MIT": ["MIT", "the MIT License"],
    "MPL": ["MPL-2.0", "the Mozilla Public License, version 2.0"],
    "public-domain": ["CC0-1.0", "CC0 1.0 Universal", "the Unlicense"],
}

# Combined with every license name, so the classifier learns that a prefix does not imply a family.
NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "This work is licensed under",
    "Distributed under the terms of",
]

# Sentences that use license vocabulary but are not license notices.
HARD_NEGATIVES = [
    "You may not drive without a license.",
    "The bar is licensed to sell wine under the terms of its lease.",
    "The prisoner was released under an amnesty.",
    "They studied at MIT and later worked for a software foundation.",
    "The Apache lived in the south-west.",
    "Version 2.0 of the program was released to the general public.",
    "This work is the result of a creative and international effort.",
    "All seats are reserved, and the rights of the public are not affected.",
    "Entry to the library is free of charge to any person.",
    "The gnu is an antelope that can be found in the south.",
    "Ask the author or the publisher for a copy of the source code.",
    "The House of Commons is subject to the law.",
]


def _build_templates() -> dict[str, list[str]]:
    templates = {family: list(notices) for family, notices in NOTICES.items()}
    for family, (spdx_id, *names) in LICENSE_NAMES.items():
        paragraphs = templates.setdefault(family, [])
        paragraphs.append(f"SPDX-License-Identifier: {spdx_id}")
        paragraphs += [
            f"{prefix} {name}." for name in names for prefix in NOTICE_PREFIXES
        ]
    return templates


TEMPLATES = _build_templates()
