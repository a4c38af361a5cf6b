"""Text templates for license detection, each mapped to its license label."""

# Names of the three most common licenses.
LICENSE_NAMES = {
    "MIT License": "mit",
    "Apache License": "apache",
    "General Public License": "gpl",
}

# Other license names and standard license notices.
NOTICES = {
    "Lesser General Public License": "lgpl",
    "Affero General Public License": "agpl",
    "Mozilla Public License": "mpl",
    "BSD License": "bsd",
    "Creative Commons Attribution": "cc-by",
    "CC BY 4.0": "cc-by",
    "CC BY-NC": "cc-by-nc",
    "CC BY-ND": "cc-by-nd",
    "CC BY-SA": "cc-by-sa",
    "CC0 1.0": "cc0",
    "All rights reserved": "all-rights-reserved",
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction""": "mit",
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
    except in compliance with the License""": "apache",
    """This program is free software: you can redistribute it and/or modify it under the terms of
    the GNU General Public License as published by the Free Software Foundation""": "gpl",
    """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met""": "bsd",
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted""": "isc",
    "This is free and unencumbered software released into the public domain": "unlicense",
}

TEMPLATES = LICENSE_NAMES | NOTICES
