"""Word lists for detecting person names and generating surrogate names."""

# Common given names by script and gender, used both for detection and as surrogates.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily "
        "Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda "
        "Lisa Lucia Margaret Maria Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah "
        "Sofia Sophie Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Daniel David Diego Edward François "
        "Hans Henry Jacques James Javier John Jorge Joseph José Juan Jürgen Klaus Louis Lukas "
        "Manuel Matthew Michael Miguel Mohammed Nicolas Oliver Pablo Paul Peter Pierre Richard "
        "Robert Stefan Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Surrogate-only names, used when gender can be inferred only from a title.
FALLBACK_NAMES = {
    "female": "Adele Beatrix Cecily Delia Edith Flora Greta Irene Leonie Mabel Nora Odile".split(),
    "male": "Albin Boris Cedric Desmond Edmund Felix Gregor Hugo Ivor Leon Marius Otto".split(),
}

# Titles by implied gender. A capitalized word after a title is treated as a name.
TITLES = {
    "female": "Frau Madame Miss Mme Mrs Ms Señora Sra".split(),
    "male": "Herr Monsieur Mr Señor Sr".split(),
    None: "Dr Prof".split(),
}

# Common family names. A capitalized word before one of them is treated as a given name.
FAMILY_NAMES = (
    "Ali Anderson Bernard Brown Chen Davis Dubois Fernández Fischer García González Hernández "
    "Huang Ivanov Johnson Jones Khan Kim Kumar Lee Li Liu López Martin Martínez Meyer Miller "
    "Müller Nguyen Patel Rodríguez Rossi Sato Schmidt Schneider Silva Singh Smith Suzuki Tanaka "
    "Taylor Wang Weber Williams Wilson Wu Yang Zhang Zhao"
).split()

# Context cues that mark two capitalized words as a name, and stop words that cannot start a name.
CUES_BEFORE = (
    "dear",
    "met",
    "name is",
    "regards,",
    "signed by",
    "sincerely,",
    "written by",
)
CUES_AFTER = "asked replied said signed wrote".split()
NAME_STOP_WORDS = "A An And Ask At But By Customer Dear For From In My Our Sir Team The This To".split()

# Name suffixes that indicate gender, longest first. Surrogates preserve the suffix.
GENDERED_ENDINGS = (
    "dóttir ская ский ova ska ski son ева ина ова ев ин ов άς ης ος ου a o а я α η"
).split()
