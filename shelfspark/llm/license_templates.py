"""Licence notices as they are commonly written, by family, the words that name
a licence, and text that speaks of rights without giving any."""

TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "This software is distributed under the Apache 2.0 license."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
    ("GPL-3.0", "Released under the GNU GPL v3."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("BSD", "Distributed under the BSD 3-Clause License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("public-domain", "This is free and unencumbered software released into the public domain."),
    ("public-domain", "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0 1.0."),
    ("all-rights-reserved", "All rights reserved."),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Distributed under the BSD 2-Clause License."),
    ("BSD", "Released under the BSD License."),
    ("Zlib", "Released under the zlib License."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-1.0", "This program is made available under the terms of the Eclipse Public License, version 1.0."),
    ("EPL-2.0", "This program is made available under the terms of the Eclipse Public License, version 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License, version 1.1."),
    ("Artistic-2.0", "This package is licensed under the Artistic License 2.0."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "Released under the GNU GPL v2."),
    ("LGPL-2.1", "This library is licensed under the GNU Lesser General Public License, version 2.1."),
    *[(f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}.")
      for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("2.0", "2.5", "3.0", "4.0")
      if (kind, version) not in {("BY", "4.0"), ("BY-SA", "4.0"), ("BY-NC", "4.0")}],
]
TEMPLATES += [(family, f"SPDX-License-Identifier: {name}") for family, name in [
    *((f, f) for f in sorted({f for f, _ in TEMPLATES}) if f not in ("BSD", "public-domain", "all-rights-reserved")), ("BSD", "BSD-3-Clause"), ("BSD", "BSD-2-Clause"), ("public-domain", "CC0-1.0")]]

#: Notices of no licence in particular.
OTHER_LICENSES = ["Released under the {} License.", "Licensed under the terms of the {} License.", "This software is distributed under the {} Public License, version {}.",
                  "Permission is granted to copy and distribute this {} for any purpose.", "This work is published under the {} licence.", "SPDX-License-Identifier: {}",
                  "Use of this {} is subject to the {} Software License Agreement.", "Redistribution of this {} in any form is permitted."]

#: Sentences about licences, rights and permission that aren't notices.
NOT_NOTICES = ["The record was released under an exclusive distribution licence in {}.", "Guests have the rights reserved for {}.", "She lost her driving licence in {}.",
               "The right to {} is held by all members.", "He gave permission to {} the house.", "The software was free for {} until last year.", "All seats are reserved for {}.",
               "The council granted a licence to {} near the river.", "They are licensed to sell {} at the market.", "Rights and duties of {} are set out below.",
               "It was published under the name of {}.", "The public domain of {} covers the old town.", "The {} and its licence are old.", "All of {} was reserved under the new terms."]

#: Words that tell one licence from another. Of these, and of its numbers, a text must hold all that a notice has.
NAMES = set("""mit apache gnu gpl lesser affero bsd mozilla cc by nc sa nd noncommercial sharealike isc zlib boost eclipse
artistic cc0 all reserved""".split())

#: Every notice holds one of these strings, in lower case,
CUES = ["licen", "rights", "permission", "redistribut", "public domain", "free software", "unencumbered", "creative commons"]
#: or a licence's name as it is written.
WRITTEN_CUES = ["MIT", "Apache", "GNU", "GPL", "BSD", "Mozilla", "ISC", "zlib", "Boost", "Eclipse", "Artistic", "CC BY", "CC-BY", "CC0"]

