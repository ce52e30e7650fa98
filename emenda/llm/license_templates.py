"""Training data for the licence classifier: licence names, excerpts, notice templates and hard negatives."""

# Common names and SPDX identifiers for each licence family.
NAMES = {
    "AGPL": (
        "GNU Affero General Public License",
        "GNU AGPL",
        "AGPL-3.0",
        "AGPLv3 license",
    ),
    "Apache": (
        "Apache License",
        "Apache License, Version 2.0",
        "Apache-2.0",
        "Apache Software License",
    ),
    "BSD": ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"),
    "CC-BY": (
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution 4.0",
        "Creative Commons Attribution License",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-ND 4.0",
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike",
    ),
    "EPL": ("Eclipse Public License", "EPL-1.0", "EPL-2.0"),
    "GPL": (
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2 license",
        "GPLv3 license",
    ),
    "ISC": ("ISC License", "SPDX-License-Identifier: ISC"),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"),
    "MIT": ("MIT License", "SPDX-License-Identifier: MIT", "License: MIT"),
    "MPL": ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
    "Public-Domain": (
        "CC0 1.0",
        "CC0 Public Domain Dedication",
        "SPDX-License-Identifier: Unlicense",
    ),
}

# Distinctive excerpts from a family's licence text or notice.
PASSAGES = {
    "Apache": (
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "The above copyright notice and this permission notice shall be included in all copies",
    ),
    "Proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced",
        "Unauthorized copying of this file is strictly prohibited",
    ),
    "Public-Domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
        "dedicated to the public domain",
    ),
}

# Notice templates, each with a placeholder for the licence name.
PHRASINGS = (
    "{}",
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}, version 3.",
    "Distributed under the terms of the {}; see the LICENSE file for details.",
    "Text is available under a {} license unless otherwise noted.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}",
    "Copyright (c) the authors. All rights reserved. Use of this source code is governed by the {}.",
)

# Synthetic names for licences that belong to no known family.
UNKNOWN_NAMES = (
    "Example License",
    "Example Public License, Version 2.0",
    "Community Source License 1.0",
    "General Research License 4.0",
    "End User License Agreement",
)

# Sentences that share vocabulary with licence notices but are not notices.
HARD_NEGATIVES = (
    "She studied physics at MIT and later taught there.",
    "The Apache helicopter and the Apache web server share a name.",
    "You need a driving license to rent a car.",
    "The general public is invited, free of charge.",
    "The gnu is a large antelope.",
    "Version 2.0 was released under great pressure, and version 3.0 is due in May.",
    "All seats are reserved for members with voting rights.",
    "Please cc the editor by Friday.",
    "The House of Commons praised the creative industries.",
    "Mozilla makes a browser that also runs on BSD.",
    "The eclipse drew a large public.",
    "Permission to use the hall is granted to any person who asks.",
    "This work is in the domain of public health.",
)
