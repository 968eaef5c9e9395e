"""Phrases and templates used to detect public licenses."""

# Maps each license name to the label assigned to documents that contain it.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Distinctive sentences from the licenses and their recommended notices, keyed by label.
TEMPLATES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "cc-by": ("CC BY 4.0", "Commons Attribution 4.0 International"),
    "cc-by-nc": ("CC BY-NC 4.0", "Commons Attribution-NonCommercial 4.0"),
    "cc-by-nd": ("CC BY-ND 4.0", "Commons Attribution-NoDerivatives 4.0"),
    "cc-by-sa": ("CC BY-SA 4.0", "Commons Attribution-ShareAlike 4.0"),
    "cc0": ("CC0 1.0 Universal",),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "mit": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "proprietary": ("All rights reserved",),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}
