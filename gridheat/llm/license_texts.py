"""Phrases and notice templates used to detect a document's license."""

# License names that are matched as exact phrases anywhere in a text.
PHRASES = (
    ("mit", "MIT license"),
    ("apache", "Apache license"),
    ("gpl", "general public license"),
)

# License names as they appear in one-line notices.
_NAMES = (
    ("agpl", "the GNU Affero General Public License"),
    ("apache", "the Apache License"),
    ("bsd", "the BSD License"),
    ("cc-by", "CC BY"),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0"),
    ("gpl", "the GNU General Public License"),
    ("isc", "the ISC License"),
    ("lgpl", "the GNU Lesser General Public License"),
    ("mit", "the MIT License"),
    ("mpl", "the Mozilla Public License"),
)
_GNU_GRANT = (
    "free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
    "as published by the Free Software Foundation"
)
# The opening sentence of each license's standard header.
_HEADERS = (
    ("agpl", _GNU_GRANT.format("Affero ")),
    (
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("gpl", _GNU_GRANT.format("")),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("lgpl", _GNU_GRANT.format("Lesser ")),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    ("reserved", "All rights reserved."),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = _HEADERS + tuple(
    (label, f"{verb} under {name}")
    for label, name in _NAMES
    for verb in ("licensed", "released", "distributed")
)
