"""Jobs: each public function reads the raw tables from a folder and returns a DataFrame."""
