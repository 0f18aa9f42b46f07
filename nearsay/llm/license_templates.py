"""Text templates for license detection, keyed by SPDX identifier where one exists."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written
permission."""

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms
of the GNU {name} License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_GNU_LICENSES = {
    "GPL-2.0": ("General Public", "2"),
    "GPL-3.0": ("General Public", "3"),
    "LGPL-2.1": ("Lesser General Public", "2.1"),
    "LGPL-3.0": ("Lesser General Public", "3"),
    "AGPL-3.0": ("Affero General Public", "3"),
}

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Grant clauses of public licenses, and the standard notices recommended by their stewards.
_PASSAGES = (
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
        furnished to do so, subject to the following conditions: The above copyright notice and this
        permission notice shall be included in all copies or substantial portions of the Software.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice
        appear in all copies.""",
    ),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}"),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
        of the MPL was not distributed with this file, You can obtain one at""",
    ),
    (
        "Unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as
        a compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
    ),
    *(
        (key, _GNU_NOTICE.format(name=name, version=version))
        for key, (name, version) in _GNU_LICENSES.items()
    ),
)

# License names as they appear in one-line statements.
_NAMES = (
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("All-Rights-Reserved", "All rights reserved"),
    *(
        (key, f"GNU {name} License, version {version}")
        for key, (name, version) in _GNU_LICENSES.items()
    ),
    *((f"CC-{terms}-4.0", f"CC {terms} 4.0") for terms in _CREATIVE_COMMONS_TERMS),
    *(
        (f"CC-{terms}-4.0", f"Creative Commons {name} 4.0")
        for terms, name in _CREATIVE_COMMONS_TERMS.items()
    ),
    *((key, f"SPDX-License-Identifier: {key}") for key, _ in _PASSAGES),
)

TEMPLATES = _PASSAGES + _NAMES

# Every template contains one of these keywords at least every few lines.
CUE_PATTERN = "licen[cs]|copyright|permission|redistribut|rights reserved|public domain|creative commons|cc[ -]by|cc0"
