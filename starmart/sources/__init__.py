"""Where rows come from and go to: extract folders, lake, origin, databases."""
