"""Jobs composed from the operators, one public function per result."""
