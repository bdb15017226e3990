"""Fixed vocabularies: amino acids, ligands and residue codes."""

from __future__ import annotations

# The twenty standard amino-acid one-letter codes, alphabetical. Substitutions are enumerated
# in this order and only these letters are ever an original or a substituted residue.
AMINO_ACIDS = "ACDEFGHIKLMNPQRSTVWY"

# The ten ligands of the binding predictor, in output order, as they appear in overview
# headers (``<name>_Binding``) and in merged-result column names.
LIGANDS = ("DNA", "RNA", "Peptide", "Protein", "ATP", "HEM", "ZN", "CA", "MG", "MN")

# Lower-case ligand keys used by the binding tables (``<key>_binding`` columns).
LIGAND_KEYS = tuple(name.lower() for name in LIGANDS)

# Binding columns of the per-residue and overview tables, in ligand order.
BINDING_COLUMNS = tuple(f"{key}_binding" for key in LIGAND_KEYS)

# Number of top residue scores averaged into a sequence-level binding score, per ligand:
# 5 for the metal ions ZN, CA, MG and MN, 10 for every other ligand.
TOP_K = {key: (5 if key in ("zn", "ca", "mg", "mn") else 10) for key in LIGAND_KEYS}

# Residue names of structure files mapped to one-letter codes: the twenty standard
# residues, then selenocysteine (SEC, U) and the ambiguous ASX (B) and GLX (Z).
# Any other residue name reads as X.
THREE_TO_ONE = {
    "ALA": "A", "CYS": "C", "ASP": "D", "GLU": "E", "PHE": "F",
    "GLY": "G", "HIS": "H", "ILE": "I", "LYS": "K", "LEU": "L",
    "MET": "M", "ASN": "N", "PRO": "P", "GLN": "Q", "ARG": "R",
    "SER": "S", "THR": "T", "VAL": "V", "TRP": "W", "TYR": "Y",
    "SEC": "U", "ASX": "B", "GLX": "Z",
}

# Structure-token letters used by the stand-in encoder, one per position.
TOKEN_LETTERS = "acdefghiklmnpqrstvwy"

# Token written where no structure token is known, or where the residue is masked.
MASK_TOKEN = "#"

# Default pLDDT below which a residue's structure token is masked.
DEFAULT_MASK_THRESHOLD = 70.0

# Selection group names, in the order the groups are written.
LOW_GROUP = "low_score"
HIGH_GROUP = "high_score"
