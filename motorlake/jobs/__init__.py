"""Jobs that keep the warehouse tables up to date. Every job can be interrupted at any point and safely rerun."""
