"""Text templates that `licenses.scan_licenses` uses to detect licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """License text to search for, and the `label` assigned to its matches.

    A notice matches when enough of its words occur close together, in any order. A `phrase` matches
    only when all of its words occur consecutively and in order.
    """

    label: str
    text: str
    phrase: bool = False


# Short mentions of common licenses, and the opening sentences of their published notices. No notice
# is contained in one with a different label, since set-based matching could not distinguish them.
LICENSE_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT License", phrase=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", phrase=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", phrase=True),
    LicenseTemplate("all-rights-reserved", "All rights reserved."),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial"
    ),
    LicenseTemplate(
        "cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike"
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate("gpl", "under the GNU General Public License"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
