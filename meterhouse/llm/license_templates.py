"""Templates for detecting licence notices."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A notice template for the licence identified by ``label``.

    Every key phrase must be part of ``text`` and must match as an exact word sequence.
    ``confidence`` is the score of a complete match.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...]
    confidence: float = 1.0

    @classmethod
    def mention(cls, label: str, name: str) -> LicenseTemplate:
        """Create a template for a licence name alone, which is weaker evidence than a notice."""
        return cls(label, name, (name,), 0.5)


LICENSE_NAMES = (
    LicenseTemplate.mention("mit", "MIT License"),
    LicenseTemplate.mention("apache", "Apache License"),
    LicenseTemplate.mention("gpl", "General Public License"),
)

# Standard notices published by the licence stewards, plus common one-line variants.
NOTICES = (
    LicenseTemplate("mit", "Released under the MIT License", ("MIT License",)),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate(
        "apache", "Licensed under the Apache License, Version 2.0", ("Apache License",)
    ),
    LicenseTemplate(
        "gpl",
        "This work is licensed under the GNU General Public License",
        ("GNU General Public License",),
    ),
    LicenseTemplate(
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
        ("GNU General Public License",),
    ),
    LicenseTemplate(
        "lgpl", "GNU Lesser General Public License", ("Lesser General Public License",)
    ),
    LicenseTemplate(
        "agpl", "GNU Affero General Public License", ("Affero General Public License",)
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License",),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("for any purpose", "is hereby granted"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication", ("CC0 1.0",)),
    LicenseTemplate("cc-by", "Licensed under CC BY 4.0", ("CC BY 4.0",)),
    LicenseTemplate(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
        ("Creative Commons Attribution 4.0",),
    ),
    LicenseTemplate("cc-by-sa", "Licensed under CC BY-SA 4.0", ("CC BY-SA",)),
    LicenseTemplate(
        "cc-by-sa",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        ("Attribution-ShareAlike",),
    ),
    LicenseTemplate("cc-by-nc", "Licensed under CC BY-NC 4.0", ("CC BY-NC",)),
    LicenseTemplate(
        "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        ("Attribution-NonCommercial",),
    ),
    LicenseTemplate.mention("all-rights-reserved", "All rights reserved"),
)

TEMPLATES = (*LICENSE_NAMES, *NOTICES)
