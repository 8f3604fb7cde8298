"""Texts that common licences are recognised by: the notices that files carry, and openings of licence files."""

#: (licence, text) pairs; a licence may have several texts.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ "
                   "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                     "the following conditions are met. Neither the name of the copyright holder nor the names of its contributors "
                     "may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License. Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]

#: The name for text whose owner grants nothing. It counts only where no licence is named beside it.
RESERVED = "All-Rights-Reserved"
_GNU = {"GPL": ("General", "program", ("1", "2")), "LGPL": ("Lesser General", "library", ("2.1", "3")),
        "AGPL": ("Affero General", "program", ("3",))}
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_TWO_CLAUSES = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
                "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
                "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")

for _name, (_kind, _work, _versions) in _GNU.items():
    for _version in _versions:
        _full = _version if "." in _version else f"{_version}.0"
        TEMPLATES += [
            (f"{_name}-{_full}", f"This work is licensed under the GNU {_kind} Public License, version {_version}."),
            (f"{_name}-{_full}", f"This {_work} is free software: you can redistribute it and/or modify it under the terms of the GNU {_kind} "
                                 f"Public License as published by the Free Software Foundation, either version {_version} of the License, "
                                 "or (at your option) any later version."),
            (f"{_name}-{_full}", f"GNU {_kind} Public License Version {_version}"),
        ]
for _terms, _title in _CREATIVE_COMMONS.items():
    for _version, _area in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
        TEMPLATES += [(f"CC-{_terms}-{_version}", f"Licensed under CC {_terms} {_version}."),
                      (f"CC-{_terms}-{_version}", f"This work is licensed under a Creative Commons {_title} {_version} {_area} License.")]
TEMPLATES += [
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("BSD-2-Clause", _TWO_CLAUSES),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", f"{_TWO_CLAUSES} Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
                  "use, compile, sell, or distribute this software, for any purpose, commercial or non-commercial, and by any means."),
    (RESERVED, "All rights reserved."),
]
