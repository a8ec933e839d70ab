"""Standard licence notice text, used for classifier training and template matching."""

from __future__ import annotations

from collections.abc import Iterable

# Format strings for licence notices, with a placeholder for the licence name.
NOTICE_FORMATS = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {} license.",
    "This project is made available under the {}; see the LICENSE file for details.",
    "The content of this page is available under {} unless otherwise noted.",
    "Use of this source code is governed by the {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
)

# Common names and SPDX identifiers for each licence family.
LICENSE_NAMES = {
    "MIT": ("MIT License", "MIT licence", "MIT", "Expat License"),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache-2.0",
        "Apache Software License",
    ),
    "BSD": (
        "BSD 3-Clause License",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "New BSD License",
        "BSD-style license",
    ),
    "ISC": ("ISC License", "ISC"),
    "MPL": ("Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL-2.0"),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPLv3",
        "GPL-2.0-only",
        "GPL-3.0-or-later",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Lesser General Public License, version 3",
        "GNU LGPL",
        "LGPL-2.1",
    ),
    "AGPL": (
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "GNU AGPL",
        "AGPL-3.0",
    ),
    "CC-BY": (
        "Creative Commons Attribution 4.0 International",
        "Creative Commons Attribution",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "CC-BY-SA": (
        "Creative Commons Attribution-ShareAlike 4.0 International",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ),
    "CC-BY-ND": (
        "Creative Commons Attribution-NoDerivatives 4.0 International",
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
    ),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial 4.0 International",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
    ),
    "public-domain": ("CC0 1.0 Universal", "CC0-1.0", "Unlicense"),
}

# Distinctive sentences from each family's licence text or standard header.
LICENSE_PASSAGES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}

# Licences outside the families above. The classifier must label their notices as unknown.
OTHER_LICENSE_NAMES = (
    "Academic Free License 3.0",
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Common Development and Distribution License",
    "Eclipse Public License 2.0",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "Microsoft Public License",
    "Open Database License",
    "Open Government Licence, version 3",
    "SIL Open Font License",
    "zlib License",
)

# Synthetic sentences that use licence vocabulary without granting or reserving any rights.
HARD_NEGATIVES = (
    "She lost her driving license last year.",
    "The restaurant is licensed to serve wine.",
    "He studied at MIT before he moved to Boston.",
    "The Apache web server was released in 1995, and version 2.0 followed later.",
    "The museum is open to the general public free of charge.",
    "All seats are reserved, and all passengers have the same rights.",
    "The prisoner was released under the terms of the agreement.",
    "This work is the result of a project that ran under the old rules.",
    "A gnu was grazing under the trees on the commons.",
    "See the file for details on the content of this page.",
    "Permission was granted to any person who asked for a copy.",
    "The source code of this program is available in binary form.",
)


def notices(names: Iterable[str]) -> list[str]:
    """Return a notice for every combination of licence name and notice format."""
    return [
        notice_format.format(name) for name in names for notice_format in NOTICE_FORMATS
    ]


def standard_templates() -> dict[str, list[str]]:
    """Return the notices and passages for each licence family."""
    return {
        family: [
            *notices(LICENSE_NAMES.get(family, ())),
            *LICENSE_PASSAGES.get(family, ()),
        ]
        for family in LICENSE_NAMES | LICENSE_PASSAGES
    }
