"""Default license templates for the `licenses` module."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """License text and its `label`. `tolerance` is the maximum word edit distance as a fraction of its word count."""

    label: str
    text: str
    tolerance: float = 0.0


# Names of the main license families. These must match exactly, since changing one word can name a different license.
FAMILY_NAMES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

# Names of specific versions, variants and additional licenses.
SPECIFIC_NAMES = (
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

# Public license grants and standard notices. Fuzzy-matched because they are often shortened, rewrapped or filled in.
NOTICES = tuple(
    LicenseTemplate(label, text, tolerance=0.2)
    for label, text in {
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
            associated documentation files (the "Software"), to deal in the Software without restriction, including
            without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
            copies of the Software""",
        "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
            is hereby granted, provided that the above copyright notice and this permission notice appear in all
            copies.""",
        "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
            provided that the following conditions are met""",
        "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
            except in compliance with the License. You may obtain a copy of the License at""",
        "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
            General Public License as published by the Free Software Foundation""",
        "lgpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
            Lesser General Public License as published by the Free Software Foundation""",
        "agpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
            Affero General Public License as published by the Free Software Foundation""",
        "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
            MPL was not distributed with this file, You can obtain one at""",
        "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
            modify, publish, use, compile, sell, or distribute this software""",
    }.items()
)

TEMPLATES = FAMILY_NAMES + SPECIFIC_NAMES + NOTICES
