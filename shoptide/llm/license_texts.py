"""Reference licence text: the names of each licence family, grant templates, and standard notices."""

# The names and identifiers by which each family is cited.
LICENSE_NAMES = {
    "Apache": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache Software License",
        "Apache-2.0",
    ],
    "MIT": ["MIT License", "MIT licence", "Expat License", "MIT"],
    "BSD": [
        "BSD License",
        "BSD 3-Clause License",
        "2-Clause BSD License",
        "BSD-style license",
        "BSD-3-Clause",
    ],
    "ISC": ["ISC License", "ISC"],
    "MPL": [
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 1.1",
        "MPL-2.0",
    ],
    "EPL": ["Eclipse Public License v1.0", "Eclipse Public License 2.0", "EPL-2.0"],
    "GPL": [
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPLv2",
        "GPLv3",
        "GPL-2.0-only",
        "GPL-3.0-or-later",
    ],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Lesser General Public License, version 3",
        "GNU Library General Public License, version 2",
        "GNU LGPL",
        "LGPLv3",
        "LGPL-2.1-or-later",
    ],
    "AGPL": [
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "GNU AGPL",
        "AGPLv3",
        "AGPL-3.0-only",
    ],
    "CC-BY": [
        "Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution License",
        "CC BY 3.0",
        "CC BY 4.0",
    ],
    "CC-BY-SA": [
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "Creative Commons Attribution-Share Alike License",
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
    ],
    "CC-BY-ND": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "Creative Commons Attribution-NoDerivs License",
        "CC BY-ND 3.0",
        "CC BY-ND 4.0",
    ],
    "CC-BY-NC": [
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives License",
        "CC BY-NC 3.0",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
    ],
    "public-domain": ["CC0 1.0 Universal", "Creative Commons Zero", "CC0", "Unlicense"],
}

# Licence grant phrases, with a placeholder for the licence name.
GRANT_TEMPLATES = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {}.",
    "This project is licensed under the {}.",
    "Text is available under the {}.",
    "Use of this source code is governed by the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
    "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
    "option) any later version."
)

# The opening sentences of each family's standard notice or text.
NOTICES = {
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0 which is available at",
    ],
    "GPL": [_GNU_NOTICE.format("")],
    "LGPL": [_GNU_NOTICE.format("Lesser ")],
    "AGPL": [_GNU_NOTICE.format("Affero ")],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ],
}

# Licences outside the families above, used as training examples for the "unknown" class.
OTHER_LICENSE_NAMES = [
    "Academic Free License 3.0",
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Business Source License 1.1",
    "Common Development and Distribution License",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "LaTeX Project Public License, version 1.3",
    "Microsoft Public License",
    "Open Database License",
    "Open Government Licence 3.0",
    "PostgreSQL License",
    "Python Software Foundation License, Version 2",
    "Server Side Public License",
    "SIL Open Font License",
    "zlib License",
]

# Ordinary sentences that share vocabulary with licence notices but do not grant a licence.
HARD_NEGATIVES = [
    "She lost her driving license last year.",
    "He was released under the terms of his bail.",
    "The restaurant is licensed to sell wine.",
    "They studied physics at MIT.",
    "The Apache lived in the southwest.",
    "Apache version 2.0 is installed on the server.",
    "The museum is open to the general public.",
    "All seats are reserved.",
    "All people have the same rights.",
    "Send it by mail and cc the team.",
    "This work is hard, and the software is free of charge.",
    "A gnu grazed on the commons.",
    "The server runs BSD.",
    "The domain name is public.",
]


def build_templates() -> dict[str, list[str]]:
    """Return each family's templates: every grant phrase filled in with each of its names, plus its notices."""
    grants_by_family = {
        family: [grant.format(name) for name in names for grant in GRANT_TEMPLATES]
        for family, names in LICENSE_NAMES.items()
    }
    return {
        family: grants_by_family.get(family, []) + NOTICES.get(family, [])
        for family in LICENSE_NAMES | NOTICES
    }
